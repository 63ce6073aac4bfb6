import numpy as np
import pandas as pd
import pytest

from tests.support import (
    make_df,
    prepare_trips_in_pandas,
    collect_rows,
    trip,
    make_trip_year,
)
from tripmill.models.demand_forecast import forecast_hourly_pickups, forecast_month

HOURS_OF_THE_YEAR = pd.date_range("2017-01-01", periods=365 * 24, freq="h")
MORNINGS = pd.date_range("2017-01-01 08:30", "2017-11-30 08:30").to_pydatetime()


def compute_december_baseline(tables_dir):
    """Return actual trips and the historical hour-of-week mean per borough and December hour."""
    rows = []
    for borough, trips in prepare_trips_in_pandas(tables_dir).groupby("pu_borough"):
        counts = (
            trips.pickup_ts.dt.floor("h")
            .value_counts()
            .reindex(HOURS_OF_THE_YEAR)
            .fillna(0)
        )
        history, december = counts[:"2017-11"], counts["2017-12":]
        means = history.groupby([history.index.weekday, history.index.hour]).mean()
        if history.any():
            rows += [
                (borough, ts, n, means[ts.weekday(), ts.hour])
                for ts, n in december.items()
            ]
    return pd.DataFrame(rows, columns=["pu_borough", "hour_start", "actual", "usual"])


def get_morning_forecasts(spark, trips):
    forecast_df = forecast_hourly_pickups(spark, make_trip_year(spark, trips))
    return [
        row.predicted_trips for row in forecast_df.collect() if row.hour_start.hour == 8
    ]


@pytest.mark.parametrize(
    "source", ["small_tables", "tables", "large_tables", "odd_tables"]
)
def test_holdout_error_is_near_or_below_baseline(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    baseline = compute_december_baseline(tables_dir)
    forecast = forecast_hourly_pickups(spark, tables_dir).toArrow().to_pandas()
    joined = forecast.merge(
        baseline, on=["pu_borough", "hour_start"], validate="one_to_one"
    )

    assert len(joined) == len(forecast) == len(baseline)
    assert (joined.actual_trips == joined.actual).all()
    assert (joined.predicted_trips >= 0).all()
    error = np.linalg.norm(joined.predicted_trips - joined.actual)
    assert error <= 1.05 * np.linalg.norm(joined.usual - joined.actual)


def test_constant_demand_is_forecast_exactly_without_holdout_leakage(spark):
    december_spike = [trip("2017-12-05 08:00:00")] * 40 + [
        trip("2017-12-05 08:00:00", pu_location_id=3)
    ]
    assert get_morning_forecasts(
        spark, [*map(trip, MORNINGS), *december_spike]
    ) == pytest.approx([1.0] * 31)


def compute_error_ratio_to_baseline(spark, hourly_rates):
    """Return December's ratio of forecast error to historical-mean error on simulated demand."""
    counts = pd.Series(
        np.random.default_rng(1).poisson(hourly_rates), HOURS_OF_THE_YEAR
    )
    rows = [
        ("Harbour", ts.date(), ts.hour, trip_count) for ts, trip_count in counts.items()
    ]
    hourly_df = make_df(
        spark, rows, "pu_borough string, day date, pu_hour int, trips long"
    )
    forecast = forecast_month(hourly_df, 2017, 12).toArrow().to_pandas()
    history = counts[:"2017-11"]
    means = history.groupby([history.index.weekday, history.index.hour]).mean()
    baseline = [means[ts.weekday(), ts.hour] for ts in forecast.hour_start]
    actual = forecast.actual_trips
    return np.linalg.norm(forecast.predicted_trips - actual) / np.linalg.norm(
        baseline - actual
    )


@pytest.mark.parametrize("hourly_rate", [50, 5000, 500_000])
def test_november_only_increase_is_not_extrapolated(spark, hourly_rate):
    rates = hourly_rate * np.where(HOURS_OF_THE_YEAR.month == 11, 1.08, 1)
    assert compute_error_ratio_to_baseline(spark, rates) == pytest.approx(1)


def test_year_long_growth_trend_is_extrapolated(spark):
    assert (
        compute_error_ratio_to_baseline(spark, np.linspace(5000, 6000, 365 * 24)) < 0.7
    )


def test_forecast_is_empty_without_history(spark, empty_tables, odd_tables):
    assert collect_rows(forecast_hourly_pickups(spark, empty_tables)) == []
    assert collect_rows(forecast_hourly_pickups(spark, odd_tables, month=1)) == []
