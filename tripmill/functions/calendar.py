"""Date part extraction and period filters for wall-clock timestamps.

Date parts are computed arithmetically from epoch seconds. ``date_format`` and ``date_trunc``
convert to the session time zone, which shifts timestamps in a daylight saving gap. ``hour`` and
``to_date`` are correct, but allocate a date-time object per row, doubling the cost of a report.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schema import Side

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400
TIME_SLOTS = 2 * HOURS_PER_DAY
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Months in each season. Winter is January, February and December of the same calendar year.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}

# Default days of the week and hours of the day for the nightlife filter.
NIGHTLIFE_DAYS = ("Friday", "Saturday")
NIGHTLIFE_HOURS = (20, 21, 22, 23, 0, 1, 2, 3, 4)


def month_start(year: int, month: int) -> date:
    """Return the first day of a month; month 13 is January of the following year."""
    return date(year + 1, 1, 1) if month == 13 else date(year, month, 1)


def in_months(ts_col: str, year: int, first: int = 1, last: int = 12) -> Column:
    """Return whether ``ts_col`` falls in months ``first`` to ``last`` (inclusive) of ``year``.

    A range on the raw column allows predicate pushdown, which ``year(ts_col) = ...`` does not.
    """
    start = month_start(year, first)
    end = month_start(year, last + 1)
    return F.expr(
        f"{ts_col} >= TIMESTAMP_NTZ '{start}' AND {ts_col} < TIMESTAMP_NTZ '{end}'"
    )


def _seconds_sql(ts_col: str) -> str:
    return f"unix_timestamp(CAST({ts_col} AS TIMESTAMP_NTZ))"


def _days_sql(ts_col: str) -> str:
    return f"int(floor({_seconds_sql(ts_col)} / {SECONDS_PER_DAY}))"


def to_wall_clock_seconds(ts_col: str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01, ignoring daylight saving."""
    return F.expr(_seconds_sql(ts_col))


def from_wall_clock_seconds(seconds: Column) -> Column:
    """Convert the result of :func:`to_wall_clock_seconds` back to a timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds.cast("interval second")


def date_of(ts_col: str) -> Column:
    return F.expr(f"date_from_unix_date({_days_sql(ts_col)})")


def month_of(ts_col: str) -> Column:
    return F.month(date_of(ts_col))


def hour_of(ts_col: str) -> Column:
    return F.expr(f"int(pmod({_seconds_sql(ts_col)}, {SECONDS_PER_DAY}) div 3600)")


def minute_of(ts_col: str) -> Column:
    return F.expr(f"int(pmod({_seconds_sql(ts_col)}, 3600) div 60)")


def weekday_of(ts_col: str) -> Column:
    """Return the weekday index (0 = Monday, 6 = Sunday). Epoch day 0 was a Thursday."""
    return F.expr(f"pmod({_days_sql(ts_col)} + {WEEKDAYS.index('Thursday')}, 7)")


def weekday_name(weekday: Column | str) -> Column:
    """Return the full English name for a weekday index from :func:`weekday_of`."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return F.get(F.expr(f"array({names})"), weekday)


def calendar_parts(side: Side) -> dict[str, Column]:
    """Return the month, day, weekday name, hour and minute for ``side``, keyed by column name."""
    return {
        side.month: month_of(side.time),
        side.day: F.dayofmonth(date_of(side.time)),
        side.weekday: weekday_name(weekday_of(side.time)),
        side.hour: hour_of(side.time),
        side.minute: minute_of(side.time),
    }


def at_hour(date_col: str, hour_col: str) -> Column:
    """Combine date and hour columns into the wall-clock timestamp at the start of that hour."""
    return F.col(date_col).cast("timestamp_ntz") + F.make_dt_interval(hours=hour_col)


def time_slot(ts_col: str) -> Column:
    """Return the hour of the day as 0-23 from Monday to Friday and as 24-47 on weekends."""
    is_weekend = weekday_of(ts_col) >= WEEKDAYS.index("Saturday")
    return hour_of(ts_col) + F.when(is_weekend, HOURS_PER_DAY).otherwise(0)


def season_name(ts_col: str) -> Column:
    """Return the name of the season the timestamp falls in."""
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return F.element_at(
        F.lit([season_by_month[month] for month in range(1, 13)]), month_of(ts_col)
    )


def in_season(side: Side, season: str, year: int | None = None) -> Column:
    """Return whether this side of a trip falls in the season, regardless of the other side.

    With ``year``, filter on the raw timestamp to allow predicate pushdown. Otherwise, filter on
    the month column of prepared trips to allow partition pruning on the stored table.
    """
    months = SEASON_MONTHS[season]
    if year is None:
        return F.col(side.month).isin(*months)
    return reduce(or_, (in_months(side.time, year, month, month) for month in months))


def is_nightlife(
    side: Side,
    days: Sequence[str] = NIGHTLIFE_DAYS,
    hours: Sequence[int] = NIGHTLIFE_HOURS,
) -> Column:
    """Return whether this side of a prepared trip falls within the nightlife days and hours.

    Uses the timestamp's calendar date: by default, Friday 02:00 matches and Sunday 02:00 does not.
    """
    return F.col(side.weekday).isin(*days) & F.col(side.hour).isin(*hours)
