WITH identified AS (
    SELECT month(pickup_ts)::INT AS pu_month,
           total_amount,
           coalesce(total_amount < 0, false) AS is_void,
           (vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance,
            abs(total_amount)) AS trip,
           row_number() OVER (PARTITION BY trip, is_void) AS copy_no
    FROM clean_trips
),
paired AS (
    SELECT *, count(*) OVER (PARTITION BY trip, copy_no) = 2 AS has_partner
    FROM identified
)
SELECT pu_month,
       count(*) AS trip_count,
       count(*) FILTER (is_void AND has_partner) AS voided_trips,
       round(coalesce(sum(-total_amount) FILTER (is_void AND has_partner), 0), 2) AS voided_revenue,
       count(*) FILTER (is_void AND NOT has_partner) AS unmatched_voids,
       count(*) FILTER (NOT is_void AND NOT has_partner) AS net_trips
FROM paired
GROUP BY pu_month
