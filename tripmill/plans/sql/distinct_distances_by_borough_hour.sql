SELECT DISTINCT pu_borough, pu_hour, trip_distance
FROM enriched_trips
ORDER BY trip_distance DESC, pu_borough, pu_hour
