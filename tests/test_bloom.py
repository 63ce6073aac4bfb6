import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tripmill.operators.bloom import BLOCK_BYTES, build_bloom_filter, with_might_contain
from tripmill.operators.lookup import measure_broadcast_bytes


@pytest.mark.parametrize(
    "limit, most_strangers", [(10**6, 0.01), (24_000, 0.05), (0, 1.0)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, limit, most_strangers
):
    df = spark.range(-100_000, 100_000)
    keys_df = spark.range(-100_000, 100_000, 10)
    probed_df = with_might_contain(df, F.col("id"), keys_df, "passes", limit)
    pass_rates_df = probed_df.groupBy(F.col("id") % 10 == 0).agg(
        F.avg(F.col("passes").cast("int"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[True] == 1 and pass_rates[False] <= most_strangers


def test_saturated_filter_stays_within_size_limit(spark):
    assert (
        measure_broadcast_bytes(build_bloom_filter(spark.range(100_000), blocks=3))
        <= 3 * BLOCK_BYTES
    )


@pytest.mark.parametrize(
    "keys", [[], [1, 1, None]], ids=["no keys", "repeats and null"]
)
def test_preserves_input_rows_and_columns(spark, keys):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b")]
    probed_df = with_might_contain(
        make_df(spark, rows, "block long, words string"),
        F.col("block"),
        make_df(spark, list(zip(keys)), "key long"),
        "passes",
    )
    assert_same_rows(probed_df, [(*row, row[0] in keys) for row in rows])
