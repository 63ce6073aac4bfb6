SELECT do_borough,
       do_zone,
       count(do_zone) AS zone_count,
       do_location_id,
       count(do_location_id) AS trip_count
FROM enriched_trips
GROUP BY do_borough, do_zone, do_location_id
ORDER BY trip_count DESC, do_borough, do_zone, do_location_id
