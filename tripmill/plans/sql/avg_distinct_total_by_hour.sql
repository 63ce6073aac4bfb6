SELECT pu_hour, avg(total_amount) AS avg_total
FROM (SELECT DISTINCT pu_hour, pu_day, total_amount FROM enriched_trips)
GROUP BY pu_hour
