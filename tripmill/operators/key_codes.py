"""Integer encodings for the string columns that reports group by.

Grouping by a string takes about twice as long per trip as grouping by an integer, so trips are
grouped by an integer code that is decoded after aggregation.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.calendar import weekday_name, weekday_of
from tripmill.operators.lookup import fits_broadcast, join_lookup
from tripmill.operators.prepare import with_zones, alias_zone_columns
from tripmill.schema import Side


class KeyCode(NamedTuple):
    """A key encoding: ``encode`` adds ``column`` to trips, ``decode`` adds labels to aggregates."""

    column: str
    stands_for: tuple[str, ...]
    encode: Callable[[DataFrame], DataFrame]
    decode: Callable[[DataFrame], DataFrame]


def weekday_code(side: Side) -> KeyCode:
    """Return an encoding of the weekday name as its number."""
    code_col = f"{side.weekday}_code"
    return KeyCode(
        code_col,
        (side.weekday,),
        lambda trips: trips.withColumn(code_col, weekday_of(side.time)),
        lambda grouped_df: grouped_df.withColumn(side.weekday, weekday_name(code_col)),
    )


def location_code(side: Side, zones: DataFrame) -> KeyCode:
    """Return an encoding of borough and zone as a location id that is already a grouping key."""
    return KeyCode(
        side.location,
        (side.borough, side.zone),
        lambda trips: trips,
        lambda grouped_df: with_zones(grouped_df, zones, side),
    )


def label_code(side: Side, label_col: str, zones: DataFrame) -> KeyCode:
    """Return an encoding of a borough or zone name as its minimum location id. Null stays null."""
    code_col = f"{label_col}_code"
    # Coalesce a broadcast-sized lookup to one partition so that the window needs no shuffle.
    zones = zones.coalesce(1) if fits_broadcast(zones) else zones
    labelled_df = alias_zone_columns(zones, side).dropna(subset=label_col)
    encoded_df = labelled_df.withColumn(
        code_col, F.min(side.location).over(Window.partitionBy(label_col))
    )
    label_lookup = encoded_df.filter(F.col(side.location) == F.col(code_col)).select(
        code_col, label_col
    )
    return KeyCode(
        code_col,
        (label_col,),
        lambda trips: join_lookup(
            trips, encoded_df.select(side.location, code_col), [side.location]
        ),
        lambda grouped_df: join_lookup(grouped_df, label_lookup, [code_col]),
    )


def substitute_key_codes(keys: Sequence[str], codes: Iterable[KeyCode]) -> list[str]:
    """Replace encoded columns in ``keys`` with their code columns, dropping duplicates."""
    key_to_code_col = {key: code.column for code in codes for key in code.stands_for}
    return list(dict.fromkeys(key_to_code_col.get(key, key) for key in keys))
