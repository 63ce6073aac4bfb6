"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import run_concurrently
from tripmill.catalog import QUERIES
from tripmill.sql_definitions import SQL_FILES

SINGLE_SCAN_QUERIES = [
    *(name for name in QUERIES if name in SQL_FILES and name != "sql_view_query"),
    "approx_daily_routes",
    "approx_trip_quantiles",
]


@pytest.fixture(scope="module")
def finished_queries(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    # Disable auto-broadcast so the plans do not depend on the test tables being small.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_query(name):
        result_df = QUERIES[name](session, small_tables)
        result_df.collect()
        return result_df

    return run_concurrently(run_query, SINGLE_SCAN_QUERIES)


@pytest.fixture
def executed_plan(finished_queries, capsys):
    """Return a function that gets a query's final plan after adaptive query execution (AQE)."""

    def get_final_plan(name):
        finished_queries[name].result().explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def find_trip_scans(plan):
    """Return the executed scans of the trips table, excluding those in subquery initial plans."""
    scans, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        if "FileScan" in line and "trips.parquet" in line:
            scans.append(line)
    return scans


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_single_scan_with_pushdown_and_no_shuffle_joins_or_python_udfs(
    executed_plan, name
):
    plan = executed_plan(name)
    (scan,) = find_trip_scans(plan)
    assert "GreaterThanOrEqual(pickup_ts,2017-01-01" in scan
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python", plan
    )


def test_report_prunes_columns_and_skips_unused_joins(executed_plan):
    plan = executed_plan("avg_tip_by_weekday_hour")
    assert (
        "struct<pickup_ts:timestamp_ntz,dropoff_ts:timestamp_ntz,tip_amount:double>"
        in plan
    )
    assert "Join" not in plan


def test_borough_report_joins_trips_once_and_groups_by_borough_code(executed_plan):
    plan = executed_plan("payments_by_borough")
    pre_aggregation_plan = plan[
        plan.index("partial_count") : plan.index("trips.parquet")
    ]
    assert pre_aggregation_plan.count("BroadcastHashJoin") == 1
    assert "HashAggregate(keys=[pu_borough_code" in plan
    assert "do_location_id" not in plan


def test_zone_ranking_joins_lookup_after_aggregation(executed_plan):
    plan = executed_plan("pickup_zones")
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_preparation_does_not_shuffle(executed_plan):
    assert "ShuffleQueryStage" not in executed_plan("enriched_trips")


@pytest.mark.parametrize("name", ["top_routes", "pickup_zones_by_weekday"])
def test_top_n_query_avoids_global_sort(executed_plan, name):
    assert "TakeOrderedAndProject" in executed_plan(name)
