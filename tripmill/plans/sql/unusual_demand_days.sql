WITH counts AS (
    SELECT pu_borough, pickup_ts::DATE AS pickup_date, count(*) AS trip_count
    FROM zoned_trips
    GROUP BY ALL
),
days AS (
    SELECT pu_borough, pickup_date, sum(trip_count)::BIGINT AS trip_count
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT pu_borough, DATE '2017-01-01' + unnest(range(365))::INT, 0
        FROM (SELECT DISTINCT pu_borough FROM counts)
    )
    GROUP BY ALL
),
compared AS (
    SELECT d.pu_borough, d.pickup_date, d.trip_count, median(n.trip_count) AS usual_trips
    FROM days d
    JOIN days n
      ON n.pu_borough IS NOT DISTINCT FROM d.pu_borough
     AND abs(n.pickup_date - d.pickup_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN abs(trip_count - usual_trips)
                <= greatest(usual_trips / 4, 3 * sqrt(usual_trips + 1))
               THEN 'normal'
           WHEN trip_count > usual_trips THEN 'high'
           ELSE 'low'
       END AS status
FROM compared
