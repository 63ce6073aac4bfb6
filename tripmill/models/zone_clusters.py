"""Cluster pickup zones by hourly demand pattern, such as commuter, office and nightlife zones.

A zone's profile is the share of its trips in each hour of the day. Profiles are clustered by
k-means, weighted by trip count. MLlib's k-means may stop early or leave a cluster empty, so each
iteration is implemented with Spark aggregations; only the centroids carry over between iterations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import HOURS_PER_DAY
from tripmill.functions.literals import nested_literal
from tripmill.operators.trip_sets import TripSet
from tripmill.sources.tables import ReportSource, open_trips
from tripmill.workspace import materialize

HOURS = range(HOURS_PER_DAY)

Profile = tuple[float, ...]

_SQUARED_DISTANCES = """
    transform(centres, centre ->
        aggregate(
            zip_with(counts, centre, (n, share) -> pow(n / trip_count - share, 2)),
            0D,
            (total, square) -> total + square))
"""


def _hourly_counts(trips: TripSet) -> DataFrame:
    """Return ``trip_count`` and an array of 24 hourly ``counts`` per pickup location id."""
    hourly_df = trips.group(
        ["pu_location_id", "pu_hour"],
        F.isnotnull("pu_location_id"),
        trips=trips.count(),
    )
    hourly_sums = ", ".join(f"sum(IF(pu_hour = {hour}, trips, 0))" for hour in HOURS)
    return hourly_df.groupBy("pu_location_id").agg(
        F.sum("trips").alias("trip_count"), F.expr(f"array({hourly_sums}) AS counts")
    )


def _normalize_counts(counts: list[int]) -> Profile:
    total = sum(counts)
    return tuple(count / total for count in counts)


def _assign_clusters(zones: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Assign each zone to its nearest centroid, adding ``cluster`` and ``centre_distance``."""
    return zones.withColumn(
        "centres", nested_literal(centroids, "array<array<double>>")
    ).selectExpr(
        *zones.columns,
        f"{_SQUARED_DISTANCES} AS squares",
        "int(array_position(squares, array_min(squares))) - 1 AS cluster",
        "sqrt(array_min(squares)) AS centre_distance",
    )


def _seed_centres(zones: DataFrame, centroids: list[Profile], k: int) -> list[Profile]:
    """Add the highest-cost zones as centroids until there are ``k`` or every cost is zero."""
    while len(centroids) < k:
        cost = F.expr("trip_count * pow(coalesce(centre_distance, 1), 2)")
        candidates = _assign_clusters(zones, centroids).filter(cost > 0)
        seed_zone = candidates.orderBy(cost.desc(), "pu_location_id").first()
        if seed_zone is None:
            break
        centroids = [*centroids, _normalize_counts(seed_zone.counts)]
    return centroids


def _update_centres(zones: DataFrame, centroids: list[Profile]) -> list[Profile]:
    """Return the weighted mean profile of each non-empty cluster."""
    hourly_sums = ", ".join(f"sum(counts[{hour}])" for hour in HOURS)
    totals = (
        _assign_clusters(zones, centroids)
        .groupBy("cluster")
        .agg(F.expr(f"array({hourly_sums})"))
    )
    return [_normalize_counts(counts) for _, counts in sorted(totals.collect())]


def cluster_zones(zones: DataFrame, k: int) -> DataFrame:
    """Group zones into ``k`` non-empty clusters, or one per distinct profile if there are fewer.

    Centroids are computed from integer sums, so they repeat exactly once the assignments converge.
    """
    centroids: list[Profile] = []
    seen_centroids = []
    while (centroids := _seed_centres(zones, centroids, k)) not in seen_centroids:
        seen_centroids.append(centroids)
        centroids = _update_centres(zones, centroids)
    return _assign_clusters(zones, centroids).drop("counts", "squares")


def zone_demand_clusters(
    spark: SparkSession, source: ReportSource, *, k: int = 5
) -> DataFrame:
    """Return each pickup location's hourly demand cluster and its distance from the centroid."""
    zones = materialize(_hourly_counts(open_trips(spark, source)), "zone_profiles")
    return cluster_zones(zones, k)
