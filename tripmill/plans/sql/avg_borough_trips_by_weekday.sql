WITH cells AS (
    SELECT pu_weekday, count(vendor_id) AS trip_count
    FROM enriched_trips
    GROUP BY pu_weekday, pu_borough
)
SELECT pu_weekday, avg(trip_count) AS avg_trips
FROM cells
GROUP BY pu_weekday
ORDER BY avg_trips DESC, pu_weekday
