SELECT payment_type, count(payment_type) AS trip_count, pu_hour
FROM enriched_trips
GROUP BY payment_type, pu_hour
