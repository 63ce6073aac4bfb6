SELECT avg(tip_amount) AS avg_tip
FROM enriched_trips
