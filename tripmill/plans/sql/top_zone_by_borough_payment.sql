SELECT pu_borough, payment_type, pu_location_id, pu_zone, trip_count
FROM pickup_zones_by_payment
WHERE pu_location_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pu_borough, payment_type ORDER BY trip_count DESC, pu_location_id
) = 1
