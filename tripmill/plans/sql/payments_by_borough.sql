SELECT pu_borough, payment_type, count(payment_type) AS trip_count
FROM enriched_trips
GROUP BY pu_borough, payment_type
ORDER BY trip_count DESC, pu_borough, payment_type
