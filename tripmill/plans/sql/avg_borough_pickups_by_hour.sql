WITH cells AS (
    SELECT pu_hour, count(pu_location_id) AS trip_count
    FROM enriched_trips
    GROUP BY pu_hour, pu_borough
)
SELECT pu_hour, avg(trip_count) AS avg_trips
FROM cells
GROUP BY pu_hour
ORDER BY avg_trips DESC, pu_hour
