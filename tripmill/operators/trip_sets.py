"""Trip datasets that reports aggregate over.

A report defines its grouping keys and aggregations once, against a :class:`TripSet`. The same
report then runs on raw records (:class:`TripYear`), prepared records (:class:`PreparedTrips`) and
pre-aggregated summaries (:class:`tripmill.operators.summaries.TripSummary`).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.measures import measure
from tripmill.operators.key_codes import (
    KeyCode,
    substitute_key_codes,
    label_code,
    location_code,
    weekday_code,
)
from tripmill.operators.prepare import (
    prepare,
    with_calendar,
    with_duration,
    with_zones,
    within_year,
)
from tripmill.schema import DEFAULT_YEAR, SIDES, Side


class TripSet(ABC):
    """A trip dataset that supports grouped aggregation. As in SQL, aggregates ignore nulls."""

    # Set only when the trips are raw records of a known year.
    year: int | None = None

    @abstractmethod
    def groupable(self) -> DataFrame:
        """Return the DataFrame to group, with every prepared column not replaced by a key code."""

    def codes_for(self, keys: Sequence[str]) -> list[KeyCode]:
        """Return the key codes that replace some of ``keys`` when grouping :meth:`groupable`."""
        return []

    def group(
        self, keys: Sequence[str], where: Column | None = None, **aggregations: Column
    ) -> DataFrame:
        """Group by ``keys`` and compute the named ``aggregations``.

        ``keys`` and ``where`` refer to the columns of the prepared trips. Build the aggregations
        with this instance's aggregate methods.
        """
        codes, df = self.codes_for(keys), self.groupable()
        for code in codes:
            df = code.encode(df)
        df = df if where is None else df.filter(where)
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        grouped_df = df.groupBy(*substitute_key_codes(keys, codes)).agg(*agg_exprs)
        for code in codes:
            grouped_df = code.decode(grouped_df)
        return grouped_df.select(*keys, *aggregations) if codes else grouped_df

    def count(self, column: str | None = None) -> Column:
        """Count all trips, or only those with a non-null ``column`` if given."""
        return F.count(column or F.lit(1))

    def count_if(self, condition: Column) -> Column:
        return F.count_if(condition)

    def sum(self, column: str) -> Column:
        return F.sum(measure(column))

    def mean(self, column: str) -> Column:
        return F.avg(measure(column))

    def max(self, column: str) -> Column:
        return F.max(measure(column))

    def min(self, column: str) -> Column:
        return F.min(measure(column))


class PreparedTrips(TripSet):
    """Trips that already have the grouping columns, such as those read from a stored table."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def groupable(self) -> DataFrame:
        return self.rows


class TripYear(TripSet):
    """One year of raw trip records and their zone lookup, prepared on demand for each query.

    Spark prunes unused calendar columns but not unused joins, so the lookup is joined only for
    sides whose borough or zone is a grouping key. Results match fully prepared trips as long as
    the lookup's ids are unique. To filter the trips by a label, use :meth:`prepared`.

    ``zones`` may be a callable, which is invoked only if a query needs the lookup.
    """

    def __init__(
        self,
        records: DataFrame,
        zones: DataFrame | Callable[[], DataFrame],
        year: int = DEFAULT_YEAR,
    ):
        self.records = records
        self.year = year
        self._zones = zones

    @cached_property
    def zones(self) -> DataFrame:
        return self._zones() if callable(self._zones) else self._zones

    def kept(self) -> DataFrame:
        """Return the raw records that start and end in the year."""
        return within_year(self.records, self.year)

    def prepared(self) -> DataFrame:
        """Return the year's trips with all 32 prepared columns."""
        return prepare(self.records, self.zones, self.year)

    def zoned(self, *sides: Side) -> DataFrame:
        """Return the rows of :meth:`prepared` with raw columns and at least these sides' labels."""
        return with_zones(self.kept(), self.zones, *sides)

    def groupable(self) -> DataFrame:
        return with_duration(with_calendar(self.kept(), *SIDES))

    def codes_for(self, keys: Sequence[str]) -> list[KeyCode]:
        codes = []
        for side in SIDES:
            label_cols = [
                column for column in (side.borough, side.zone) if column in keys
            ]
            if label_cols and side.location in keys:
                codes.append(location_code(side, self.zones))
            else:
                codes += [label_code(side, column, self.zones) for column in label_cols]
            if side.weekday in keys:
                codes.append(weekday_code(side))
        return codes


class UncheckedTripYear(TripYear):
    """A :class:`TripYear` whose lookup may have duplicate ids, as in a manually maintained file.

    Duplicates make a trip count once per match in every report, so neither join can then be skipped.
    """

    @cached_property
    def _has_unique_ids(self) -> bool:
        id_counts = self.zones.groupBy("location_id").agg(
            F.count("location_id").alias("listings")
        )
        return id_counts.filter(F.col("listings") > 1).isEmpty()

    def zoned(self, *sides: Side) -> DataFrame:
        return super().zoned(*sides) if self._has_unique_ids else self.prepared()

    def groupable(self) -> DataFrame:
        return super().groupable() if self._has_unique_ids else self.prepared()

    def codes_for(self, keys: Sequence[str]) -> list[KeyCode]:
        return super().codes_for(keys) if self._has_unique_ids else []
