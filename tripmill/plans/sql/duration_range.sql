SELECT max(trip_duration) AS max_duration, min(trip_duration) AS min_duration
FROM enriched_trips
