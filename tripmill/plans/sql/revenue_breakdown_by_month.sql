WITH checked AS (
    SELECT *,
           total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
               - improvement_surcharge AS gap
    FROM clean_trips
)
SELECT month(pickup_ts)::INT AS pu_month,
       count(*) AS trip_count,
       round(sum(fare_amount), 2) AS fare_amount,
       round(sum(extra), 2) AS extra,
       round(sum(mta_tax), 2) AS mta_tax,
       round(sum(tip_amount), 2) AS tip_amount,
       round(sum(tolls_amount), 2) AS tolls_amount,
       round(sum(improvement_surcharge), 2) AS improvement_surcharge,
       round(sum(total_amount), 2) AS revenue,
       count(*) FILTER (round(gap, 2) <> 0) AS mismatched_trips,
       round(sum(gap), 2) AS unexplained_amount
FROM checked
GROUP BY pu_month
