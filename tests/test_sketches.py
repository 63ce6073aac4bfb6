"""Tests that approximate reports stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import prepare_trips_in_pandas, collect_rows, trip, make_trip_year
from tripmill import TripYear
from tripmill.operators.quantiles import sketch_quantiles
from tripmill.plans.distributions import approx_trip_quantiles
from tripmill.plans.routes import approx_daily_routes
from tripmill.schema import ROUTE

MEASURES = {
    "distance": "trip_distance",
    "duration": "trip_duration",
    "total": "total_amount",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def assert_quantiles_within_rank_error(row, values):
    assert row.value_count == len(values)
    assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
    max_rank_error = 0.001 * len(values) + 1
    for name, probability in QUANTILES.items():
        assert (values <= row[name]).sum() >= probability * len(values) - max_rank_error
        assert (values < row[name]).sum() <= probability * len(values) + max_rank_error


@pytest.mark.parametrize("source", ["large_tables", "odd_tables", "empty_tables"])
def test_quantiles_per_borough(spark, request, source):
    folder = request.getfixturevalue(source)
    expected = {
        (None if pd.isna(borough) else borough, measure): group[column]
        .dropna()
        .to_numpy()
        for borough, group in prepare_trips_in_pandas(folder).groupby(
            "pu_borough", dropna=False
        )
        for measure, column in MEASURES.items()
    }
    rows = approx_trip_quantiles(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert_quantiles_within_rank_error(row, expected[row.pu_borough, row.measure])


def test_merged_sketches_of_large_sorted_group_stay_within_rank_error(spark):
    df = spark.range(3_000_000, numPartitions=300)
    (row,) = sketch_quantiles(df, [], {"number": F.col("id")}, QUANTILES).collect()
    assert_quantiles_within_rank_error(row, np.arange(3_000_000))


def test_all_null_measure_is_omitted(spark):
    quantiles_df = approx_trip_quantiles(
        spark, make_trip_year(spark, [trip(total_amount=None)])
    )
    assert sorted(collect_rows(quantiles_df)) == [
        ("Harbour", "distance", 1, 3.0, 3.0, 3.0),
        ("Harbour", "duration", 1, 600.0, 600.0, 600.0),
    ]


def test_daily_routes(spark, any_tables):
    trips = prepare_trips_in_pandas(any_tables)
    trips_by_day = dict(list(trips.groupby(trips.pickup_ts.dt.date)))
    rows = approx_daily_routes(spark, any_tables).collect()
    assert len(rows) == len(trips_by_day)
    for day, trip_count, estimate in rows:
        exact_route_count = len(
            trips_by_day[day][list(ROUTE)].dropna().drop_duplicates()
        )
        assert trip_count == len(trips_by_day[day])
        assert abs(estimate - exact_route_count) <= max(0.05 * exact_route_count, 3)


def test_route_estimate_handles_high_cardinality_and_ignores_duplicates(spark):
    base = make_trip_year(spark, [trip()])
    location_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(300)))
    all_routes_df = base.records.withColumn(ROUTE[0], location_ids).withColumn(
        ROUTE[1], location_ids
    )
    baseline = approx_daily_routes(spark, TripYear(all_routes_df, base.zones)).first()
    duplicated_df = all_routes_df.union(all_routes_df).repartition(5)
    result = approx_daily_routes(spark, TripYear(duplicated_df, base.zones)).first()
    assert baseline.route_estimate == pytest.approx(90_000, rel=0.05)
    assert (result.trip_count, result.route_estimate) == (
        180_000,
        baseline.route_estimate,
    )


def test_route_estimate_is_zero_for_day_without_complete_routes(spark):
    (row,) = approx_daily_routes(
        spark, make_trip_year(spark, [trip(do_location_id=None)])
    ).collect()
    assert (row.trip_count, row.route_estimate) == (1, 0)
