SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(pu_borough) = 0 THEN 'pu_borough' END,
           CASE WHEN grouping(pu_weekday) = 0 THEN 'pu_weekday' END,
           CASE WHEN grouping(pu_hour) = 0 THEN 'pu_hour' END,
           CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END
       ), ''), 'all') AS grouped_by,
       pu_borough,
       pu_weekday,
       pu_hour,
       payment_type,
       count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue,
       avg(tip_amount) AS avg_tip
FROM enriched_trips
GROUP BY CUBE (pu_borough, pu_weekday, pu_hour, payment_type)
HAVING count(*) > 0
