SELECT max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
FROM enriched_trips
