SELECT pu_borough,
       do_borough,
       count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY pu_borough) AS share_pct
FROM enriched_trips
GROUP BY pu_borough, do_borough
