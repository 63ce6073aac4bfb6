SELECT pu_borough,
       pu_zone,
       count(pu_zone) AS zone_count,
       pu_location_id,
       count(pu_location_id) AS trip_count,
       pu_weekday
FROM enriched_trips
GROUP BY pu_borough, pu_zone, pu_location_id, pu_weekday
ORDER BY trip_count DESC, pu_borough, pu_zone, pu_location_id, pu_weekday
LIMIT 100000
