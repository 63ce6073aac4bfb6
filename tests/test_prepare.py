from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    make_dirty_trips,
    collect_rows,
    trip,
    make_trip_year,
)
from tripmill import TripYear
from tripmill.jobs.quarantine import quarantine
from tripmill.plans import overall, preparation, zones
from tripmill.schema import PREPARED_SCHEMA, TRIP_COLUMNS
from tripmill.sources.tables import read_table, read_year
from tripmill.sources.views import register_views


def test_prepared_trips_match_declared_schema(spark, odd_tables):
    prepared_df = read_year(spark, odd_tables).prepared()
    assert prepared_df.schema.simpleString() == PREPARED_SCHEMA.simpleString()


def test_pickup_and_dropoff_must_be_in_selected_year(spark):
    starts = ["2019-12-31 23:55:00", "2020-01-01 00:00:00", "2020-12-31 23:50:00", None]
    trips = make_trip_year(
        spark, [trip(), *map(trip, starts), trip(starts[1], None)], year=2020
    )
    assert collect_rows(trips.prepared().select("pickup_ts")) == [
        (datetime(2020, 1, 1),)
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    prepared_df = make_trip_year(spark, [trip("2017-03-12 02:30:15", 1800)]).prepared()
    calendar_df = prepared_df.select(
        "pu_weekday", "pu_hour", "pu_minute", "do_hour", "trip_duration"
    )
    assert collect_rows(calendar_df) == [("Sunday", 2, 30, 3, 1800)]


def test_null_join_key_is_unmatched_and_duplicate_key_fans_out(spark):
    lookup_rows = [
        (None, "A", "Nowhere", None),
        (1, "B", "East", None),
        (1, "C", "West", None),
    ]
    prepared_df = make_trip_year(
        spark, [trip(do_location_id=None)], lookup_rows
    ).prepared()
    assert_same_rows(
        prepared_df.select("pu_zone", "do_zone"), [("East", None), ("West", None)]
    )


def test_valid_and_quarantined_records_reconcile_with_input(spark, tmp_path):
    trips = make_trip_year(spark, make_dirty_trips())
    rejected_df = quarantine(trips, str(tmp_path / "quarantine"))
    valid_df = trips.prepared().select(*TRIP_COLUMNS)
    assert_same_rows(valid_df.union(rejected_df.drop("reason")), trips.records)
    with pytest.raises(AnalysisException, match="already exists"):
        quarantine(trips, str(tmp_path / "quarantine"))


def test_register_views_replaces_existing_views(spark):
    register_views(make_trip_year(spark, [trip(), trip()]))
    register_views(
        make_trip_year(spark, [trip(pu_location_id=4), trip("2001-01-01 10:00:00")])
    )
    assert collect_rows(spark.sql("SELECT pu_zone, pu_weekday FROM trip_data")) == [
        ("NA", "Wednesday")
    ]
    assert spark.table("timed_trips").count() == 2


def test_reports_accept_path_trip_year_or_prepared_dataframe(spark, odd_tables):
    trips = read_year(spark, odd_tables)
    expected = collect_rows(zones.pickup_zones_summer(spark, odd_tables))
    assert collect_rows(zones.pickup_zones_summer(spark, trips)) == expected
    assert collect_rows(zones.pickup_zones_summer(spark, trips.prepared())) == expected


@pytest.mark.parametrize(
    "keys",
    [
        ["pu_zone"],
        ["do_zone", "do_borough", "do_weekday"],
        ["pu_borough", "pu_location_id", "do_borough", "pu_weekday"],
    ],
)
def test_grouping_by_encoded_keys_matches_grouping_by_strings(spark, odd_tables, keys):
    trips = read_year(spark, odd_tables)
    assert_same_rows(
        trips.group(keys, n=trips.count()), trips.prepared().groupBy(keys).count()
    )


def test_raw_record_query_rejects_prepared_trips(spark, odd_tables):
    with pytest.raises(TypeError, match="TripYear"):
        preparation.clean_trips(spark, read_year(spark, odd_tables).prepared())


def test_zone_lookup_is_loaded_lazily(spark, odd_tables):
    trips = TripYear(
        read_table(spark, odd_tables, "trips"), lambda: pytest.fail("opened")
    )
    assert overall.avg_tip(spark, trips).count() == 1
