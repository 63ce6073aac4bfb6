import numpy as np
import pandas as pd
import pytest

from tests.support import prepare_trips_in_pandas, collect_rows, trip, make_trip_year
from tripmill.models.zone_clusters import zone_demand_clusters


def make_pickups(location_id, hours):
    return [
        trip(f"2017-05-10 {hour:02}:00:00", pu_location_id=location_id)
        for hour in hours
    ]


def get_cluster_members(clusters_df):
    clusters_pdf = clusters_df.toArrow().to_pandas()
    return sorted(
        sorted(ids) for _, ids in clusters_pdf.groupby("cluster").pu_location_id
    )


@pytest.mark.parametrize("source", ["small_tables", "large_tables", "odd_tables"])
def test_clustering_converges_to_five_clusters(spark, request, source):
    folder = request.getfixturevalue(source)
    trips = prepare_trips_in_pandas(folder)
    hourly_counts = pd.crosstab(trips.pu_location_id, trips.pu_hour)
    result = (
        zone_demand_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("pu_location_id")
    )
    assert list(result.pu_location_id) == list(hourly_counts.index)
    assert list(result.trip_count) == list(hourly_counts.sum(axis=1))
    assert set(result.cluster) == set(range(5))

    profiles = hourly_counts.to_numpy() / result.trip_count.to_numpy()[:, None]
    cluster_masks = [
        (result.cluster == cluster_id).to_numpy() for cluster_id in range(5)
    ]
    centroids = [
        np.average(profiles[mask], axis=0, weights=result.trip_count[mask])
        for mask in cluster_masks
    ]
    distances = np.linalg.norm(profiles[:, None] - np.array(centroids), axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    assert result.centre_distance.to_numpy() == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))


def test_separates_morning_and_night_zones(spark):
    trips = [
        *make_pickups(1, [7, 8, 8]),
        *make_pickups(2, [7, 7, 8, 9] * 30),
        *make_pickups(3, [23, 0, 1]),
        *make_pickups(4, [23, 23, 0] * 20),
    ]
    assert get_cluster_members(
        zone_demand_clusters(spark, make_trip_year(spark, trips), k=2)
    ) == [[1, 2], [3, 4]]


def test_identical_profiles_share_cluster_even_with_fewer_than_k_clusters(spark):
    trips = (
        make_pickups(1, [7, 8, 9])
        + make_pickups(2, [7, 8, 9] * 7)
        + make_pickups(3, [1])
        + make_pickups(None, [2])
    )
    clusters_df = zone_demand_clusters(spark, make_trip_year(spark, trips))
    assert get_cluster_members(clusters_df) == [[1, 2], [3]]
    assert set(collect_rows(clusters_df.select("cluster", "centre_distance"))) == {
        (0, 0.0),
        (1, 0.0),
    }


def test_empty_input_returns_no_clusters(spark, empty_tables):
    assert collect_rows(zone_demand_clusters(spark, empty_tables)) == []
