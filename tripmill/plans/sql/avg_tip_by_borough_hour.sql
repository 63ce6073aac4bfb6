SELECT pu_borough, pu_hour, avg(tip_amount) AS avg_tip
FROM enriched_trips
GROUP BY pu_borough, pu_hour
