SELECT row_number() OVER (
           ORDER BY count(*) DESC, pu_location_id, do_location_id
       )::INT AS "position",
       pu_location_id,
       pu_zone,
       do_location_id,
       do_zone,
       count(*) AS trip_count,
       avg(trip_distance) AS avg_distance,
       avg(trip_duration) AS avg_duration,
       avg(total_amount) AS avg_total
FROM enriched_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, pu_zone, do_location_id, do_zone
QUALIFY "position" <= 100
