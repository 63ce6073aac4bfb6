SELECT month(pickup_ts)::INT AS pu_month,
       count(*) AS trip_count,
       count(*) FILTER (dropoff_ts = pickup_ts) AS zero_duration,
       count(*) FILTER (dropoff_ts < pickup_ts) AS negative_duration,
       count(*) FILTER (trip_distance = 0) AS zero_distance,
       count(*) FILTER (total_amount < 0) AS negative_total,
       count(*) FILTER (p.location_id IS NULL) AS unmatched_pickup,
       count(*) FILTER (d.location_id IS NULL) AS unmatched_dropoff,
       count(*) - count(DISTINCT t) AS repeated_rows
FROM clean_trips t
LEFT JOIN zones p ON p.location_id = t.pu_location_id
LEFT JOIN zones d ON d.location_id = t.do_location_id
GROUP BY pu_month
