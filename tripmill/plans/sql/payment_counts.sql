SELECT payment_type, count(payment_type) AS trip_count
FROM enriched_trips
GROUP BY payment_type
