"""Forecast a month's hourly pickups per borough from the earlier months of the year.

The forecast is the borough's mean for that hour of the week. It is scaled by the drift in citywide
demand over the last four weeks, but only if backtests on the earlier months show a clear
improvement.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import HOURS_PER_DAY, at_hour, month_start
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import materialize

RECENT_DAYS = 28

# Drift tends to decay, so it is damped by this factor and then capped.
DRIFT_DAMPING = 0.5
MAX_DRIFT = 0.04

# Drift is backtested on every month from this one on. It is applied if there are enough backtests,
# it beats the baseline in most of them, and it cuts the total squared error to this ratio or less.
FIRST_BACKTEST_MONTH = 4
MIN_BACKTESTS = 4
MIN_WIN_RATE = 0.75
MAX_ERROR_RATIO = 0.9


def _weekday_means(days: np.ndarray) -> np.ndarray:
    return np.array([days[weekday::7].mean() for weekday in range(7)])


def _estimate_drift(days: np.ndarray) -> float:
    """Estimate the fractional change of upcoming demand from its baseline, given daily totals.

    Totals are normalized by weekday and compared by median, so that outliers such as a storm or
    a file loaded twice are not mistaken for a trend.
    """
    normalized = days / np.resize(_weekday_means(days).clip(min=1e-9), len(days))
    baseline = np.median(normalized)
    relative_change = (
        np.median(normalized[-RECENT_DAYS:]) / baseline - 1 if baseline else 0.0
    )
    return float(np.clip(relative_change * DRIFT_DAMPING, -MAX_DRIFT, MAX_DRIFT))


def _estimate_validated_drift(history: DataFrame, start: date) -> float:
    """Estimate drift at ``start``, capped at the largest backtested; 0 unless backtests pass."""
    month_starts = [
        month_start(start.year, month)
        for month in range(FIRST_BACKTEST_MONTH, start.month + 1)
    ]
    month_offsets = [first_day.timetuple().tm_yday - 1 for first_day in month_starts]
    if len(month_offsets) <= MIN_BACKTESTS:
        return 0.0
    daily_totals = np.zeros(month_offsets[-1])
    for day, trip_count in (
        history.groupBy(F.dayofyear("day")).agg(F.sum("trips")).collect()
    ):
        daily_totals[day - 1] = trip_count

    backtests = []
    for begin, end in zip(month_offsets, month_offsets[1:]):
        baseline, drift = np.resize(_weekday_means(daily_totals[:begin]), end)[
            begin:
        ], _estimate_drift(daily_totals[:begin])
        errors = (
            np.sum((baseline * scale - daily_totals[begin:end]) ** 2)
            for scale in (1, 1 + drift)
        )
        backtests.append((abs(drift), *errors))
    magnitudes, baseline_errors, drift_errors = np.transpose(backtests)
    if (
        np.mean(drift_errors < baseline_errors) < MIN_WIN_RATE
        or drift_errors.sum() > MAX_ERROR_RATIO * baseline_errors.sum()
    ):
        return 0.0
    return float(
        np.clip(_estimate_drift(daily_totals), -magnitudes.max(), magnitudes.max())
    )


def forecast_month(hourly_counts: DataFrame, year: int, month: int) -> DataFrame:
    """Forecast every hour of ``month`` for each borough that has earlier trips.

    ``hourly_counts`` has ``pu_borough``, ``day``, ``pu_hour`` and ``trips``; missing hours count
    as zero trips. Rows from ``month`` onwards are only used to populate ``actual_trips``.
    """
    start = month_start(year, month)
    end = month_start(year, month + 1)
    history = hourly_counts.filter(F.col("day") < start)
    hour_of_week_totals = history.groupBy(
        "pu_borough", F.weekday("day").alias("weekday"), "pu_hour"
    ).agg(F.sum("trips").alias("earlier_trips"))
    forecast_grid = (
        history.select("pu_borough")
        .distinct()
        .withColumn(
            "day", F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1)))
        )
        .withColumn(
            "pu_hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .withColumn("weekday", F.weekday("day"))
    )
    # Count how often each day's weekday occurred between January 1 and the start of the month.
    history_days = (start - month_start(year, 1)).days
    occurrences = F.floor((history_days + F.datediff("day", F.lit(start)) % 7) / 7)
    predicted = (
        F.zeroifnull("earlier_trips")
        / occurrences
        * (1 + _estimate_validated_drift(history, start))
    )
    return (
        forecast_grid.join(
            hour_of_week_totals, ["pu_borough", "weekday", "pu_hour"], "left"
        )
        .join(hourly_counts, ["pu_borough", "day", "pu_hour"], "left")
        .select(
            "pu_borough",
            at_hour("day", "pu_hour").alias("hour_start"),
            F.zeroifnull("trips").alias("actual_trips"),
            predicted.alias("predicted_trips"),
        )
    )


def forecast_hourly_pickups(
    spark: SparkSession, source: YearSource, *, month: int = 12
) -> DataFrame:
    """Forecast a month's pickups per borough and clock hour, alongside the actual counts."""
    trips = open_year(spark, source)
    counts = trips.group(
        ["pu_borough", "pu_month", "pu_day", "pu_hour"], trips=trips.count()
    )
    counts = counts.filter(F.isnotnull("pu_borough"))
    day = F.make_date(F.lit(trips.year), "pu_month", "pu_day").alias("day")
    hourly_counts = materialize(
        counts.select("pu_borough", day, "pu_hour", "trips"), "hourly_pickups"
    )
    return forecast_month(hourly_counts, trips.year, month)
