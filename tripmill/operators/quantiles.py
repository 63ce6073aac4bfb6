"""Approximate quantiles per group from mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The size parameter of the KLL sketch (Karnin, Lang and Liberty, 2016). It gives a rank error of
# about 0.02% at 99% confidence, using at most 400 KB per sketch.
SKETCH_SIZE = 16_384

# Each group's sketches are partially merged across this many tasks before the final merge.
MERGE_FAN_IN = 256


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``keys``, ``measure``, the exact ``value_count`` and one column per named quantile.

    There is one row per group and measure with at least one non-null value. Sketches are built
    map-side, so a skewed group needs no more memory or shuffle than a small one.
    """
    sketches = df.withColumn("branch", F.spark_partition_id() % MERGE_FAN_IN)
    sketches = sketches.groupBy(*keys, "branch").agg(
        *(
            F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE).alias(name)
            for name, value in measures.items()
        )
    )
    merged_df = (
        sketches.unpivot(list(keys), list(measures), "measure", "sketch")
        .groupBy(*keys, "measure")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return merged_df.filter(F.col("value_count") > 0).select(
        *keys, "measure", "value_count", *estimates
    )
