SELECT count(*) AS trip_count,
       avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_total,
       avg(trip_duration) AS avg_duration,
       avg(trip_distance / nullif(trip_duration, 0)) AS avg_efficiency,
       avg(passenger_count) AS avg_passengers,
       avg(tip_amount) AS avg_tip,
       max(trip_distance) AS max_distance,
       min(trip_distance) AS min_distance,
       max(trip_duration) AS max_duration,
       min(trip_duration) AS min_duration,
       max(total_amount) AS max_total,
       min(total_amount) AS min_total
FROM enriched_trips
