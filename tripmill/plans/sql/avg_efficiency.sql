SELECT avg(trip_distance / nullif(trip_duration, 0)) AS avg_efficiency
FROM enriched_trips
