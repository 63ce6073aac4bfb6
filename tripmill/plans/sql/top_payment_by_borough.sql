SELECT pu_borough, payment_type, count(*) AS trip_count
FROM enriched_trips
WHERE payment_type IS NOT NULL
GROUP BY pu_borough, payment_type
QUALIFY row_number() OVER (PARTITION BY pu_borough ORDER BY count(*) DESC, payment_type) = 1
