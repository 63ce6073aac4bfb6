SELECT pu_weekday, pu_hour, avg(total_amount) AS avg_total
FROM enriched_trips
GROUP BY pu_weekday, pu_hour
ORDER BY avg_total DESC, pu_weekday, pu_hour
