"""Column expressions, made of built-in functions, that several operators use."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. On pure ASCII the much faster ``lower`` does that."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and not again for each element of a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array, by doubling, in n log n steps where appending would take n²."""

    def add_earlier(totals: Column, power: Column) -> Column:
        distance = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            totals, lambda own, at: own + F.zeroifnull(F.get(totals, at - distance))
        )

    def scan(values: Column) -> Column:
        passes = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), passes), values, add_earlier)

    return let(numbers, scan)


def concat_bytes(pieces: Column) -> Column:
    """Concatenate an array of binary values. Casts between binary and text change no byte."""
    return F.array_join(pieces.cast("array<string>"), "").cast("binary")
