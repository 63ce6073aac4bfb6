import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    make_dirty_trips,
    collect_rows,
    get_shuffle_row_counts,
    trip,
    make_trip_year,
)
from tripmill.plans.fleet import ride_pooling_by_zone
from tripmill.sources.tables import read_year

RESULT_COLUMNS = ("pu_location_id", "ride_count", "poolable_rides", "saved_rides")


def expected_pooling(records, wait_seconds):
    """Return pooling counts per zone by greedily pairing consecutive rides on each route."""
    fields = ("pu_location_id", "do_location_id", "pickup_ts", "dropoff_ts")
    starts_by_route = defaultdict(list)
    for ride in {tuple(record[name] for name in fields) for record in records}:
        zone, destination, start, end = ride
        if None not in ride and start.year == end.year == 2017:
            starts_by_route[zone, destination].append(start.replace(microsecond=0))
    rides = Counter()
    poolable = Counter()
    saved = Counter()
    for (zone, _), starts in starts_by_route.items():
        starts.sort()
        poolable_indices, paired_indices = set(), set()
        for i in range(len(starts) - 1):
            if (starts[i + 1] - starts[i]).total_seconds() <= wait_seconds:
                poolable_indices |= {i, i + 1}
                if i not in paired_indices:
                    paired_indices |= {i, i + 1}
        rides[zone] += len(starts)
        poolable[zone] += len(poolable_indices)
        saved[zone] += len(paired_indices) // 2
    return [(zone, rides[zone], poolable[zone], saved[zone]) for zone in rides]


def get_result_shuffle_counts(df):
    df.collect()
    return list(get_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("wait_seconds", [0, 1, 300, 50_000, 3 * 86_400])
def test_pooling_matches_reference_for_dirty_and_near_midnight_trips(
    spark, wait_seconds
):
    rng = random.Random(3)
    offsets = [-601, -301, -300, -299, -1, -0.5, 0, 0.5, 1, 299, 300, 301, 601, 43_200]
    boundary_trips = [
        trip(
            datetime(2017, 3, rng.randint(1, 31))
            + timedelta(seconds=rng.choice(offsets)),
            rng.choice([600, 600.25]),
            pu_location_id=rng.choice([1, 2, 999]),
            do_location_id=rng.choice([1, 2, None]),
        )
        for _ in range(900)
    ]
    records = [*make_dirty_trips(), *boundary_trips, *boundary_trips[:100]]
    pooling_df = ride_pooling_by_zone(
        spark, make_trip_year(spark, records), wait_seconds=wait_seconds
    )
    assert_same_rows(
        pooling_df.select(*RESULT_COLUMNS), expected_pooling(records, wait_seconds)
    )


def test_pooling_chain_can_span_multiple_days(spark):
    starts = [
        datetime(2017, 5, 10, 23, 55) + timedelta(minutes=5 * n) for n in range(866)
    ]
    pooling_df = ride_pooling_by_zone(spark, make_trip_year(spark, map(trip, starts)))
    assert collect_rows(pooling_df.select(*RESULT_COLUMNS)) == [(1, 866, 866, 433)]


def test_rides_are_shuffled_only_twice(spark, tables):
    trip_count = read_year(spark, tables).kept().count()
    shuffle_counts = get_result_shuffle_counts(ride_pooling_by_zone(spark, tables))
    assert sum(row_count > trip_count / 10 for row_count in shuffle_counts) == 2


def test_trips_are_deduplicated_before_shuffle(spark):
    shuffle_counts = get_result_shuffle_counts(
        ride_pooling_by_zone(spark, make_trip_year(spark, [trip()] * 5000))
    )
    assert 0 < max(shuffle_counts) <= spark.sparkContext.defaultParallelism
