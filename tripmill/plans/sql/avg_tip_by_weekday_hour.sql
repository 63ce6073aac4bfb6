SELECT pu_weekday, pu_hour, avg(tip_amount) AS avg_tip
FROM enriched_trips
GROUP BY pu_weekday, pu_hour
ORDER BY avg_tip DESC, pu_weekday, pu_hour
