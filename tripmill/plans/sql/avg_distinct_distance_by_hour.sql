SELECT pu_hour, avg(trip_distance) AS avg_distance
FROM distinct_distances_by_borough_hour
GROUP BY pu_hour
