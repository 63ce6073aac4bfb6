WITH cells AS (
    SELECT pu_day, count(vendor_id) AS trip_count
    FROM enriched_trips
    GROUP BY pu_day, pickup_ts::DATE, pu_borough
)
SELECT avg(trip_count) AS avg_trips, pu_day
FROM cells
GROUP BY pu_day
ORDER BY pu_day
