SELECT pu_borough, pu_hour, count(*) / count(DISTINCT pickup_ts::DATE) AS avg_trips
FROM enriched_trips
GROUP BY pu_borough, pu_hour
