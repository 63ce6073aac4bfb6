import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_dirty_trips,
    trip,
    make_trip_year,
)
from tripmill.operators.copies import deduplicate_with_counts


@pytest.mark.parametrize("limit", [10**6, 0], ids=["roomy filter", "full filter"])
def test_duplicate_counts_match_group_by_all_columns(spark, limit):
    records_df = make_trip_year(
        spark, [*make_dirty_trips(), *make_dirty_trips()[:50]]
    ).records
    assert_same_rows(
        deduplicate_with_counts(records_df, limit),
        records_df.groupBy(*records_df.columns).count(),
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    df = make_df(spark, [(1, None), (None, 1)], "a int, b int")
    assert df.selectExpr("xxhash64(a, b)").distinct().count() == 1
    assert_same_rows(deduplicate_with_counts(df), [(1, None, 1), (None, 1, 1)])


def test_deduplicates_signed_zeros_and_nans(spark):
    df = make_df(
        spark, [(0.0,), (-0.0,), (float("nan"),), (-float("nan"),)], "a double"
    )
    assert_same_rows(deduplicate_with_counts(df).select("copies"), [(2,), (2,)])


@pytest.mark.parametrize(
    "trips", [[], [trip(), trip(seconds=601)]], ids=["empty", "distinct"]
)
def test_preserves_unique_rows(spark, trips):
    deduplicated_df = deduplicate_with_counts(make_trip_year(spark, trips).records)
    assert_same_rows(deduplicated_df, [(*record.values(), 1) for record in trips])
