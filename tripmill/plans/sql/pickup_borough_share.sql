SELECT pu_borough,
       count(pu_borough) AS trip_count,
       trip_count * 100 / nullif((SELECT count(pu_borough) FROM enriched_trips), 0) AS share_pct
FROM enriched_trips
GROUP BY pu_borough
