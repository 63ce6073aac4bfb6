SELECT avg(trip_duration) AS avg_duration
FROM enriched_trips
