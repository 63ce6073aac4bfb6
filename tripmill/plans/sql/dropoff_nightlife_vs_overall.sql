SELECT do_borough,
       do_zone,
       do_location_id,
       count(*) AS trip_count,
       count(*) FILTER (
           do_weekday IN ('Friday', 'Saturday') AND do_hour NOT BETWEEN 5 AND 19
       ) AS nightlife_count
FROM enriched_trips
GROUP BY do_borough, do_zone, do_location_id
