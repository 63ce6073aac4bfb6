SELECT pu_hour, avg(trip_distance) AS avg_distance
FROM enriched_trips
GROUP BY pu_hour
