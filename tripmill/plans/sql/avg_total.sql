SELECT avg(total_amount) AS avg_total
FROM enriched_trips
