SELECT do_borough, count(do_location_id) AS trip_count, do_hour
FROM enriched_trips
GROUP BY do_borough, do_hour
ORDER BY trip_count DESC, do_borough, do_hour
