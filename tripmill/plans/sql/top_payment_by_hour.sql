SELECT pu_hour, payment_type, count(*) AS trip_count
FROM enriched_trips
WHERE payment_type IS NOT NULL
GROUP BY pu_hour, payment_type
QUALIFY row_number() OVER (PARTITION BY pu_hour ORDER BY count(*) DESC, payment_type) = 1
