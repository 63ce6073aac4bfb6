SELECT pu_borough, pu_weekday, pu_hour, avg(passenger_count) AS avg_passengers
FROM enriched_trips
GROUP BY pu_borough, pu_weekday, pu_hour
ORDER BY avg_passengers DESC, pu_borough, pu_weekday, pu_hour
