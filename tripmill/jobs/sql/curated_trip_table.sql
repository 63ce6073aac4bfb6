WITH numbered AS (
    SELECT *,
           coalesce(year(pickup_ts) = 2017 AND year(dropoff_ts) = 2017, false) AS in_year,
           row_number() OVER (PARTITION BY t) > 1 AS is_copy,
           coalesce(total_amount < 0, false) AS is_void,
           (vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance,
            abs(total_amount)) AS trip
    FROM trips t
),
judged AS (
    SELECT if(in_year, month(pickup_ts)::INT, NULL) AS pu_month,
           total_amount,
           CASE
               WHEN NOT in_year THEN 'not_in_year'
               WHEN is_copy THEN 'copy'
               WHEN is_void THEN 'void'
               WHEN row_number() OVER (PARTITION BY trip, is_copy, is_void)
                    <= count(*) FILTER (is_void) OVER (PARTITION BY trip, is_copy) THEN 'voided'
               WHEN date_diff('second', pickup_ts, dropoff_ts) BETWEEN 60 AND 10800
                    AND trip_distance > 0 AND trip_distance <= 100
                    AND total_amount > 0 AND total_amount <= 500 THEN 'trusted'
               ELSE 'implausible'
           END AS outcome
    FROM numbered
)
SELECT outcome, pu_month, count(*) AS record_count, round(sum(total_amount), 2) AS amount
FROM judged
GROUP BY ALL
