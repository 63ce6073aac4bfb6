SELECT avg(passenger_count) AS avg_passengers
FROM enriched_trips
