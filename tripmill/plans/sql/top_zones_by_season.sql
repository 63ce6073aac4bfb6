WITH ends AS (
    SELECT 'pickup' AS side, pu_month AS month_no, pu_location_id AS location_id
    FROM enriched_trips
    UNION ALL
    SELECT 'dropoff', do_month, do_location_id
    FROM enriched_trips
),
counts AS (
    SELECT side,
           CASE WHEN month_no BETWEEN 3 AND 5 THEN 'spring'
                WHEN month_no BETWEEN 6 AND 8 THEN 'summer'
                WHEN month_no BETWEEN 9 AND 11 THEN 'fall'
                ELSE 'winter' END AS season,
           location_id,
           count(*) AS trip_count
    FROM ends
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT side,
       season,
       row_number() OVER (
           PARTITION BY side, season ORDER BY trip_count DESC, location_id
       )::INT AS "position",
       location_id,
       borough,
       zone,
       trip_count
FROM counts
LEFT JOIN zones USING (location_id)
QUALIFY "position" <= 10
