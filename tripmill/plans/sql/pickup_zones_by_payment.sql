SELECT pu_borough,
       pu_zone,
       count(pu_zone) AS zone_count,
       pu_location_id,
       count(pu_location_id) AS trip_count,
       payment_type
FROM enriched_trips
GROUP BY pu_borough, pu_zone, pu_location_id, payment_type
ORDER BY trip_count DESC, pu_borough, pu_zone, pu_location_id, payment_type
