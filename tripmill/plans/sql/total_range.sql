SELECT max(total_amount) AS max_total, min(total_amount) AS min_total
FROM enriched_trips
