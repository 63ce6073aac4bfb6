"""Tests for anomaly detection, using simulated trips with injected anomalies."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, trip, void_of, make_trip_year
from tripmill.models.anomalies import NormalTrips, trip_anomaly_scores
from tripmill.schema import ROUTE, TRIP_COLUMNS
from tripmill.sources.tables import read_table

ROUTE_MILES = {(1, 2): 1.5, (1, 3): 12.0, (3, 7): 4.0}
NIGHT = datetime(2017, 5, 10, 3)
RUSH_HOUR = datetime(2017, 5, 10, 17)
SECONDS_PER_MILE = {NIGHT: 120, RUSH_HOUR: 480}


def make_route_trip(
    route=(1, 2), start=NIGHT, miles=None, pace=None, markup=1.0, **overrides
):
    miles = miles or ROUTE_MILES[route]
    seconds = round(miles * (pace or SECONDS_PER_MILE[start]))
    fare = round(markup * (2.5 + 2 * miles + seconds / 200), 2)
    defaults = {"trip_distance": miles, "fare_amount": fare, "total_amount": fare}
    return trip(start, seconds, **dict(zip(ROUTE, route)) | defaults | overrides)


def generate_normal_trips(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        route = rng.choice(list(ROUTE_MILES))
        hour = rng.choice(list(SECONDS_PER_MILE))
        yield make_route_trip(
            route,
            hour + timedelta(weeks=rng.randrange(20), minutes=rng.randrange(60)),
            miles=ROUTE_MILES[route] * rng.lognormvariate(0, 0.1),
            pace=SECONDS_PER_MILE[hour] * rng.lognormvariate(0, 0.1),
        )


ANOMALY_CASES = {
    "tripled fare": ("overcharge", make_route_trip(markup=3)),
    "half as much again": ("overcharge", make_route_trip(markup=1.5)),
    "tripled fare on a quiet route": (
        "overcharge",
        make_route_trip((2, 1), miles=1.5, markup=3),
    ),
    "third of the fare": ("undercharge", make_route_trip(markup=1 / 3)),
    "usual only for another route": ("too_far", make_route_trip((1, 2), miles=12.0)),
    "odometer stuck": ("too_near", make_route_trip((1, 3), miles=1.5)),
    "meter left running": (
        "too_slow",
        make_route_trip(dropoff_ts=NIGHT + timedelta(hours=23)),
    ),
    "rush-hour pace at night": ("too_slow", make_route_trip((1, 3), NIGHT, pace=480)),
    "night pace in the rush hour": (
        "too_fast",
        make_route_trip((1, 3), RUSH_HOUR, pace=120),
    ),
    "over in seconds": (
        "too_fast",
        make_route_trip(dropoff_ts=NIGHT + timedelta(seconds=3)),
    ),
    "clock ran backwards": (
        "no_duration",
        make_route_trip(dropoff_ts=NIGHT - timedelta(minutes=5)),
    ),
    "never moved": ("no_distance", make_route_trip(trip_distance=0.0)),
    "void": ("negative_amount", void_of(make_route_trip())),
    "free": ("no_fare", make_route_trip(markup=0)),
    "padded total": ("total_mismatch", make_route_trip(total_amount=99.0)),
    "no end": ("missing_time", make_route_trip(dropoff_ts=None)),
    "wrong year": (
        "outside_year",
        make_route_trip(start=datetime(2001, 1, 1), pace=120),
    ),
}


@pytest.fixture(scope="module")
def simulated_year(spark):
    anomalous_trips = [
        record | {"store_and_fwd_flag": name}
        for name, (_, record) in ANOMALY_CASES.items()
    ]
    return make_trip_year(
        spark, [*generate_normal_trips(seed=1, count=3000), *anomalous_trips]
    )


@pytest.fixture(scope="module")
def model(simulated_year):
    return NormalTrips.fit(simulated_year)


def test_flags_exactly_the_injected_anomalies_with_expected_reasons(
    model, simulated_year
):
    anomalies = model.score(simulated_year).filter("is_anomaly").collect()
    expected = {name: reason for name, (reason, _) in ANOMALY_CASES.items()}
    assert {row.store_and_fwd_flag: row.reason for row in anomalies} == expected


def test_held_out_normal_trips_are_not_flagged(spark, model):
    unknown_zone_trips = [
        make_route_trip(pu_location_id=None),
        make_route_trip(do_location_id=999),
    ]
    held_out = make_trip_year(
        spark, [*generate_normal_trips(seed=2, count=1000), *unknown_zone_trips]
    )
    assert {row.reason for row in model.score(held_out).collect()} == {"normal"}


EXTREME_OUTLIERS = {
    "fare": {"fare_amount": 9000.0, "total_amount": 9000.0},
    "total": {"total_amount": 9000.0},
    "duration": {"dropoff_ts": NIGHT + timedelta(hours=23)},
}


@pytest.mark.parametrize("fault", EXTREME_OUTLIERS.values(), ids=EXTREME_OUTLIERS)
def test_flags_extreme_outlier_when_any_other_field_is_null(spark, model, fault):
    other_cols = [name for name in TRIP_COLUMNS if [name] != list(fault)]
    scored_df = model.score(
        make_trip_year(
            spark, [make_route_trip(**fault) | {name: None} for name in other_cols]
        )
    )
    assert [row.is_anomaly for row in scored_df.collect()] == [True] * len(other_cols)


def test_uses_fallback_scores_only_when_primary_scores_are_missing(spark, model):
    scored_df = model.score(
        make_trip_year(
            spark,
            [
                make_route_trip(),
                make_route_trip(trip_distance=None),
                make_route_trip(tip_amount=None),
            ],
        )
    )
    has_score_df = scored_df.selectExpr(
        *(f"isnotnull({n}_score)" for n in ("duration", "fare", "total"))
    )
    assert_same_rows(
        has_score_df, [(False, False, False), (True, True, False), (False, False, True)]
    )


def test_unscorable_record_is_not_labelled_normal(spark, model):
    records = [
        make_route_trip(trip_distance=None),
        make_route_trip(fare_amount=None, total_amount=None),
    ]
    scored_df = model.score(make_trip_year(spark, records)).select(
        "trip_distance", "reason"
    )
    assert_same_rows(scored_df, [(None, "normal"), (1.5, "unscored")])


def test_flags_all_extreme_fares_and_durations_in_test_data(spark, large_tables):
    scored_df = trip_anomaly_scores(spark, large_tables)
    outliers = scored_df.filter("fare_amount > 5000 OR trip_duration > 80000").collect()
    assert any(row.trip_distance is None for row in outliers)
    assert all(row.is_anomaly for row in outliers)


def test_every_record_is_scored_once(spark, any_tables):
    scored_table = trip_anomaly_scores(spark, any_tables).toArrow()
    assert_same_rows(
        scored_table.select(TRIP_COLUMNS), read_table(spark, any_tables, "trips")
    )
    assert np.isfinite(scored_table["anomaly_score"].to_numpy()).all()
    assert scored_table["reason"].null_count == 0
