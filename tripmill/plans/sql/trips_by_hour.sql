SELECT pu_hour, count(*) AS trip_count
FROM enriched_trips
GROUP BY pu_hour
