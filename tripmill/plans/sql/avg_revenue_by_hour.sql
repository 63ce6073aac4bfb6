WITH takings AS (
    SELECT pu_hour, sum(total_amount) AS revenue
    FROM enriched_trips
    GROUP BY pu_hour, pickup_ts::DATE
)
SELECT pu_hour, avg(revenue) AS avg_revenue
FROM takings
GROUP BY pu_hour
