"""Revenue reconciliation: totals against itemised charges, and trips against their voids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import month_of
from tripmill.functions.measures import is_mismatched, round_to_cents, total_discrepancy
from tripmill.operators.voids import void_match_keys, is_void, with_void_candidates
from tripmill.schema import CHARGES, PICKUP
from tripmill.sources.tables import YearSource, open_year


def revenue_breakdown_by_month(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return monthly revenue, itemised charges and the discrepancy between them.

    ``mismatched_trips`` and ``unexplained_amount`` exclude records with any null amount.
    """
    return (
        open_year(spark, source)
        .kept()
        .groupBy(month_of(PICKUP.time).alias("pu_month"))
        .agg(
            F.count("*").alias("trip_count"),
            *(round_to_cents(F.sum(charge)).alias(charge) for charge in CHARGES),
            round_to_cents(F.sum("total_amount")).alias("revenue"),
            F.count_if(is_mismatched()).alias("mismatched_trips"),
            round_to_cents(F.sum(total_discrepancy())).alias("unexplained_amount"),
        )
    )


def voided_trips_by_month(spark: SparkSession, source: YearSource) -> DataFrame:
    """Count monthly trips net of voids. Other reports count a trip and its void as two trips.

    A record with a negative total cancels at most one matching trip. ``voided_trips`` and
    ``voided_revenue`` describe those pairs, ``unmatched_voids`` counts unpaired voids and
    ``net_trips`` counts the remaining trips. Pairs are counted per match key rather than joined, so
    heavily duplicated trips cannot cause a join explosion. Trips that cannot match a void get null
    keys, so each task pre-aggregates them to one count per month before the shuffle.
    """
    records = open_year(spark, source).kept()
    *match_keys, amount = (F.when(F.col("may_pair"), key) for key in void_match_keys())
    counts_by_key = (
        with_void_candidates(records, records)
        .groupBy(
            month_of(PICKUP.time).alias("pu_month"), *match_keys, amount.alias("amount")
        )
        .agg(F.count("*").alias("records"), F.count_if(is_void()).alias("voids"))
    )
    void_count = F.col("voids")
    non_void_count = F.col("records") - void_count
    pair_count = F.least(non_void_count, void_count)
    return counts_by_key.groupBy("pu_month").agg(
        F.sum("records").alias("trip_count"),
        F.sum(pair_count).alias("voided_trips"),
        round_to_cents(F.zeroifnull(F.sum(pair_count * F.col("amount")))).alias(
            "voided_revenue"
        ),
        F.sum(void_count - pair_count).alias("unmatched_voids"),
        F.sum(non_void_count - pair_count).alias("net_trips"),
    )
