"""Column expressions for metrics derived from a single trip record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.calendar import to_wall_clock_seconds
from tripmill.schema import CHARGES, DROPOFF, PICKUP

EFFICIENCY = "efficiency"


def duration_seconds() -> Column:
    """Return the trip duration in wall-clock seconds, which may be zero or negative."""
    return to_wall_clock_seconds(DROPOFF.time) - to_wall_clock_seconds(PICKUP.time)


def efficiency() -> Column:
    """Return miles per second for a prepared trip, or null if the duration is zero."""
    return F.try_divide("trip_distance", "trip_duration")


def measure(name: str) -> Column:
    """Resolve a measure name to a numeric prepared-trip column or the efficiency expression."""
    return efficiency() if name == EFFICIENCY else F.col(name)


def has_route() -> Column:
    """Check that both location IDs are non-null, without validating them against the lookup."""
    return F.isnotnull(PICKUP.location) & F.isnotnull(DROPOFF.location)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimals. Apply only to final sums, never to intermediate values."""
    return F.round(amount, 2)


def total_discrepancy() -> Column:
    """Return the total minus the sum of the itemised charges, or null if any value is null."""
    return F.expr(f"total_amount - ({' + '.join(CHARGES)})")


def is_mismatched() -> Column:
    """Check whether the total and the itemised charges differ by half a cent or more."""
    return F.abs(total_discrepancy()) >= 0.005


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100, total)
