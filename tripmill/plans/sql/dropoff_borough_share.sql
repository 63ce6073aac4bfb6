SELECT do_borough,
       count(do_borough) AS trip_count,
       trip_count * 100 / nullif((SELECT count(do_borough) FROM enriched_trips), 0) AS share_pct
FROM enriched_trips
GROUP BY do_borough
