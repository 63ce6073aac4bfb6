SELECT avg(trip_distance) AS avg_distance
FROM enriched_trips
