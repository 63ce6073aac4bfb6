SELECT pu_month, count(*) AS trip_count
FROM enriched_trips
GROUP BY pu_month
