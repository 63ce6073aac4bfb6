import pytest

from tests.support import (
    assert_same_rows,
    get_shuffle_row_counts,
    trip,
    void_of,
    make_trip_year,
)
from tripmill.operators.voids import with_void_candidates
from tripmill.plans.reconciliation import voided_trips_by_month
from tripmill.sources.tables import read_year


@pytest.mark.parametrize(
    "limit, bystander", [(10**6, False), (0, True)], ids=["few", "too many"]
)
def test_void_candidates_have_no_false_negatives(spark, limit, bystander):
    null_key_trip = trip(vendor_id=None, pu_location_id=None, trip_distance=0.0)
    records = [
        null_key_trip,
        void_of(null_key_trip) | {"trip_distance": -0.0},
        trip(total_amount=11.0),
    ]
    valid_df = make_trip_year(spark, records).kept()
    flagged_df = with_void_candidates(valid_df, valid_df, limit).select(
        "total_amount", "may_pair"
    )
    assert_same_rows(flagged_df, [(10.0, True), (-10.0, True), (11.0, bystander)])


def test_prefilter_excludes_most_trips_when_voids_exceed_broadcast_limit(spark, tables):
    valid_df = read_year(spark, tables).kept()
    exact_df, approx_df = (
        with_void_candidates(valid_df, valid_df, limit).filter("may_pair")
        for limit in (10**6, 1000)
    )
    assert exact_df.exceptAll(approx_df).isEmpty()
    assert exact_df.count() < approx_df.count() < valid_df.count() / 50


def test_pairing_shuffles_only_voids_and_their_candidates(spark, tables):
    valid_df = read_year(spark, tables).kept()
    void_count = valid_df.filter("total_amount < 0").count()
    num_partitions = valid_df.rdd.getNumPartitions()
    result_df = voided_trips_by_month(spark, tables)
    result_df.collect()
    max_shuffle_rows = max(
        get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan())
    )
    assert (
        0
        < max_shuffle_rows
        <= 2 * void_count + 12 * num_partitions
        < valid_df.count() / 20
    )
