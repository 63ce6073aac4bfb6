SELECT pu_borough, count(pu_location_id) AS trip_count, pu_hour
FROM enriched_trips
GROUP BY pu_borough, pu_hour
ORDER BY trip_count DESC, pu_borough, pu_hour
