"""Tests for error-prone report logic, using hand-computed expected results."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, trip, void_of, make_trip_year
from tripmill import DROPOFF, PICKUP
from tripmill.catalog import QUERIES
from tripmill.functions.calendar import SEASON_MONTHS, is_nightlife
from tripmill.operators.ranking import zone_ranking
from tripmill.plans import (
    demand,
    distances,
    fleet,
    overall,
    payments,
    reconciliation,
    routes,
    zones,
)

_FIELDS = (
    "vendor_id",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "total_amount",
)

# Pickup time and duration in seconds, followed by the values for _FIELDS.
_EDGE_CASES = [
    ("2017-01-06 20:00:00", 600, 1, 3.0, 1, 2, 1, 12.0),
    ("2017-01-06 20:30:00", 600, 1, 3.0, 2, 1, 1, 12.0),
    ("2017-01-06 20:45:00", 1800, 2, 9.0, 1, 3, 2, 30.0),
    ("2017-01-06 04:59:59", 600, 2, 3.0, 3, 1, 2, 8.0),
    ("2017-01-07 23:55:00", 600, 1, 3.0, 4, 4, 1, 9.0),
    ("2017-02-28 23:50:00", 1200, 1, 6.0, 1, 2, 1, 20.0),
    ("2017-03-12 01:50:00", 4800, 2, 24.0, 2, 3, 1, 60.0),
    ("2017-06-15 20:00:00", 0, 1, 3.0, 3, 3, 3, 12.0),
    ("2017-09-15 12:10:00", -600, 2, 3.0, 1, 1, 4, -5.0),
    ("2017-12-04 09:00:00", 600, None, 3.0, 999, 1, None, 10.0),
    ("2017-12-04 09:00:00", 600, 1, 3.0, None, 999, 2, None),
    ("2017-12-31 23:55:00", 600, 1, 3.0, 1, 2, 1, 10.0),
    ("2016-12-31 23:55:00", 600, 1, 3.0, 1, 2, 1, 10.0),
    (None, None, 1, 3.0, 1, 2, 1, 10.0),
]

SORTED_DESCENDING_BY = {
    **{
        name: "trip_count"
        for name in QUERIES
        if re.match("(pickup|dropoff)_zones", name)
    },
    "pickups_by_borough_hour": "trip_count",
    "dropoffs_by_borough_hour": "trip_count",
    "payments_by_borough": "trip_count",
    "avg_borough_trips_by_weekday": "avg_trips",
    "avg_borough_pickups_by_hour": "avg_trips",
    "avg_passengers_by_borough_weekday_hour": "avg_passengers",
    "avg_tip_by_weekday_hour": "avg_tip",
    "avg_total_by_weekday_hour": "avg_total",
    "distinct_distances_by_borough_hour": "trip_distance",
}


@pytest.fixture(scope="module")
def edge_cases(spark):
    trips = [trip(*case[:2], **dict(zip(_FIELDS, case[2:]))) for case in _EDGE_CASES]
    return make_trip_year(spark, trips)


def counts_by_id(ranking_df, side):
    return dict(collect_rows(ranking_df.select(side.location, "trip_count")))


def test_avg_efficiency_averages_signed_ratios_and_excludes_zero_durations(
    spark, edge_cases
):
    assert_same_rows(overall.avg_efficiency(spark, edge_cases), [(0.004,)])


def test_durations_ignore_daylight_saving(spark, edge_cases):
    assert collect_rows(overall.duration_range(spark, edge_cases)) == [(4800, -600)]


def test_null_key_gets_row_with_zero_share(spark, edge_cases):
    expected = [(1, 6, 60.0), (2, 4, 40.0), (None, 0, 0.0)]
    assert_same_rows(overall.vendor_share(spark, edge_cases), expected)


def test_share_is_null_when_all_keys_are_null(spark):
    trips = make_trip_year(spark, [trip(vendor_id=None)])
    assert collect_rows(overall.vendor_share(spark, trips)) == [(None, 0, None)]


def test_zone_ranking_separates_same_name_zones_and_keeps_unmatched_ids(
    spark, edge_cases
):
    assert collect_rows(zones.pickup_zones(spark, edge_cases)) == [
        ("Harbour", "Quay", 4, 1, 4),
        ("Harbour", "Quay", 2, 2, 2),
        ("Uplands", 'Mill, "Old"', 2, 3, 2),
        ("Unknown", "NA", 1, 4, 1),
        (None, None, 0, 999, 1),
        (None, None, 0, None, 0),
    ]


def test_nightlife_filter_uses_each_sides_own_date_and_hour(spark, edge_cases):
    pickups_df = zones.pickup_zones_nightlife(spark, edge_cases)
    dropoffs_df = zones.dropoff_zones_nightlife(spark, edge_cases)
    assert counts_by_id(pickups_df, PICKUP) == {1: 2, 2: 1, 3: 1, 4: 1}
    assert counts_by_id(dropoffs_df, DROPOFF) == {1: 1, 2: 1, 3: 1}


def test_nightlife_days_and_hours_are_configurable(edge_cases):
    sunday_morning = is_nightlife(PICKUP, days=["Sunday"], hours=range(5))
    assert counts_by_id(zone_ranking(edge_cases, PICKUP, sunday_morning), PICKUP) == {
        2: 1
    }


def test_pickup_and_dropoff_can_fall_in_different_seasons(spark):
    trips = make_trip_year(spark, [trip("2017-02-28 23:55:00")])
    assert counts_by_id(zones.pickup_zones_winter(spark, trips), PICKUP) == {1: 1}
    assert counts_by_id(zones.dropoff_zones_winter(spark, trips), DROPOFF) == {}
    assert counts_by_id(zones.dropoff_zones_spring(spark, trips), DROPOFF) == {2: 1}


@pytest.mark.parametrize("side", [PICKUP, DROPOFF], ids=lambda side: side.name)
def test_seasonal_counts_sum_to_annual_counts(spark, small_tables, side):
    totals = Counter()
    for season in SEASON_MONTHS:
        ranking_df = QUERIES[f"{side.name}_zones_{season}"](spark, small_tables)
        totals.update(counts_by_id(ranking_df, side))
    assert dict(totals) == counts_by_id(
        QUERIES[f"{side.name}_zones"](spark, small_tables), side
    )


def test_borough_averages_exclude_empty_groups(spark, edge_cases):
    means = dict(collect_rows(demand.avg_borough_trips_by_weekday(spark, edge_cases)))
    assert (means["Friday"], means["Monday"]) == (2.5, 1.0)


def test_distinct_averages_deduplicate_values_per_group(spark, edge_cases):
    assert (
        dict(collect_rows(distances.avg_distance_by_hour(spark, edge_cases)))[20] == 4.5
    )
    assert (
        dict(collect_rows(distances.avg_distinct_distance_by_hour(spark, edge_cases)))[
            20
        ]
        == 5.0
    )
    assert (
        dict(collect_rows(payments.avg_distinct_total_by_hour(spark, edge_cases)))[20]
        == 18.0
    )


def test_weekday_ranking_applies_global_limit_and_breaks_ties_by_label(
    spark, edge_cases
):
    top_df = zones.pickup_zones_by_weekday(spark, edge_cases, limit=3)
    assert collect_rows(
        top_df.select("pu_location_id", "pu_weekday", "trip_count")
    ) == [
        (1, "Friday", 3),
        (1, "Tuesday", 1),
        (2, "Friday", 1),
    ]


def test_top_payment_breaks_ties_by_smallest_non_null_code(spark):
    trips = make_trip_year(
        spark, [trip(payment_type=code) for code in (3, 2, None, None)]
    )
    assert collect_rows(payments.top_payment_by_hour(spark, trips)) == [(12, 2, 1)]


def test_top_routes_are_numbered_without_gaps(spark, edge_cases):
    top_df = routes.top_routes(spark, edge_cases, k=3)
    assert_same_rows(
        top_df.select("position", "pu_location_id", "do_location_id", "trip_count"),
        [(1, 1, 2, 2), (2, 1, 1, 1), (3, 1, 3, 1)],
    )


def test_frequent_route_threshold_is_inclusive(spark, edge_cases):
    assert collect_rows(routes.approx_frequent_routes(spark, edge_cases, one_in=5)) == [
        (1, 2, 2, 10)
    ]


def test_void_cancels_at_most_one_trip(spark):
    other = trip("2017-05-11 08:00:00")
    trips = make_trip_year(
        spark, [trip(), trip(), void_of(trip()), other, void_of(other), void_of(other)]
    )
    assert collect_rows(reconciliation.voided_trips_by_month(spark, trips)) == [
        (5, 6, 2, 20.0, 1, 1)
    ]


def test_occupancy_is_end_exclusive_and_carries_over_midnight(spark):
    trips = [
        trip("2017-05-10 10:00:00", 600),
        trip("2017-05-10 10:10:00", 600),
        trip("2017-05-10 23:40:00", 1200),
        trip("2017-05-10 23:50:00", 1200),
        trip("2017-05-10 09:00:00", 86_000),
    ]
    assert_same_rows(
        fleet.peak_occupied_cabs_by_day(spark, make_trip_year(spark, trips)),
        [
            (date(2017, 5, 10), 3, datetime(2017, 5, 10, 23, 50)),
            (date(2017, 5, 11), 2, datetime(2017, 5, 11)),
        ],
    )


def test_multi_day_trip_counts_toward_occupancy_on_each_date(spark):
    trips = make_trip_year(spark, [trip("2017-05-10 12:00:00", 60 * 3600)])
    peak_times = [
        datetime(2017, 5, 10, 12),
        datetime(2017, 5, 11),
        datetime(2017, 5, 12),
    ]
    expected = [(peak_time.date(), 1, peak_time) for peak_time in peak_times]
    assert_same_rows(fleet.peak_occupied_cabs_by_day(spark, trips), expected)


def test_rides_within_five_minutes_are_pooled_across_month_boundary(spark):
    chain_times = ["2017-05-31 23:55:00", "2017-06-01 00:00:00", "2017-06-01 00:05:00"]
    simultaneous = [trip(seconds=600), trip(seconds=601)]
    unpooled = [
        trip("2017-06-01 00:10:01"),
        trip("2017-06-01 00:10:01"),
        trip(do_location_id=3),
    ]
    trips = make_trip_year(
        spark,
        [*map(trip, chain_times), *simultaneous, *unpooled, trip(do_location_id=None)],
    )
    assert collect_rows(fleet.ride_pooling_by_zone(spark, trips)) == [
        (1, "Harbour", "Quay", 7, 5, 2)
    ]


@pytest.mark.parametrize("name", SORTED_DESCENDING_BY)
def test_rankings_are_sorted_descending_with_nulls_last(spark, odd_tables, name):
    values = [
        row[SORTED_DESCENDING_BY[name]]
        for row in QUERIES[name](spark, odd_tables).collect()
    ]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert len(sorted_non_null) > 1
    assert values == sorted_non_null + [None] * values.count(None)


def test_days_of_month_are_sorted_ascending(spark, odd_tables):
    days = [
        row.pu_day
        for row in demand.avg_borough_trips_by_day(spark, odd_tables).collect()
    ]
    assert days == list(range(1, 32))
