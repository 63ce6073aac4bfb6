SELECT pu_month,
       count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue,
       count(*) FILTER (pu_zone IS NOT NULL AND do_zone IS NOT NULL) AS zoned_count,
       sum(trip_duration)::BIGINT AS duration_sum
FROM enriched_trips
GROUP BY pu_month
