import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tripmill.operators.lookup import (
    BROADCAST_LIMIT_BYTES,
    measure_broadcast_bytes,
    estimate_size_bytes,
    join_lookup,
)
from tripmill.workspace import materialize


@pytest.fixture
def without_automatic_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def make_skewed_df(spark):
    """Build a skewed DataFrame of 3,200 rows, nearly all exact duplicates with join key 1."""
    join_key = F.when(F.col("id") >= 4, 1).when(F.col("id") > 0, F.col("id"))
    return spark.range(3200, numPartitions=32).select(join_key.alias("key"))


def make_lookup_df(spark):
    return make_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key bigint, label string"
    )


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcast_limit_changes_join_strategy_but_not_result(
    without_automatic_tuning, capsys, limit, join
):
    spark = without_automatic_tuning
    joined_df = join_lookup(
        make_skewed_df(spark), make_lookup_df(spark), ["key"], broadcast_limit=limit
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(
        joined_df, [(1, "a")] * 3197 + [(2, "b"), (2, "c"), (3, None), (None, None)]
    )


def test_small_lookup_of_unknown_size_is_measured_and_broadcast(
    without_automatic_tuning, capsys
):
    spark = without_automatic_tuning
    lookup_df = spark.createDataFrame([(1, "a")], "key bigint, label string")
    assert estimate_size_bytes(lookup_df) > BROADCAST_LIMIT_BYTES
    join_lookup(make_skewed_df(spark), lookup_df, ["key"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_shuffle_join_distributes_hot_key_across_partitions(without_automatic_tuning):
    spark = without_automatic_tuning
    joined_df = join_lookup(
        make_skewed_df(spark), make_lookup_df(spark), ["key"], broadcast_limit=0
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_with_large_decoded_size_is_not_broadcast(spark, capsys):
    label = "a" * 10_000
    lookup_df = materialize(
        spark.range(10_000).select("id", F.lit(label)).toDF("key", "label"), "big"
    )
    assert estimate_size_bytes(lookup_df) < BROADCAST_LIMIT_BYTES / 100
    joined_df = join_lookup(make_skewed_df(spark), lookup_df, ["key"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(joined_df.groupBy("label").count(), [(label, 3199), (None, 1)])


def test_broadcast_size_includes_nested_values(spark):
    text = F.lit("a" * 1000)
    array_col = F.array(F.struct(text), F.struct(text))
    map_col = F.create_map("id", text)
    nested_df = spark.range(10).select(array_col, map_col)
    assert 30_000 < measure_broadcast_bytes(nested_df) < 33_000
