WITH rides AS (
    SELECT pickup_ts, dropoff_ts
    FROM clean_trips
    WHERE pickup_ts < dropoff_ts
),
steps AS (
    SELECT pickup_ts AS moment, 1 AS step FROM rides
    UNION ALL
    SELECT dropoff_ts, -1 FROM rides
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 DAY)), 0
),
levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS occupied
    FROM steps
    GROUP BY moment
)
SELECT moment::DATE AS service_date, occupied AS peak_cabs, moment AS peak_time
FROM levels
WHERE occupied > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY occupied DESC, moment) = 1
