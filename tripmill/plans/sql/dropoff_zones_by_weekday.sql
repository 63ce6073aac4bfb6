SELECT do_borough,
       do_zone,
       count(do_zone) AS zone_count,
       do_location_id,
       count(do_location_id) AS trip_count,
       do_weekday
FROM enriched_trips
GROUP BY do_borough, do_zone, do_location_id, do_weekday
ORDER BY trip_count DESC, do_borough, do_zone, do_location_id, do_weekday
LIMIT 100000
