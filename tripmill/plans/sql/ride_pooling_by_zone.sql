WITH rides AS (
    SELECT DISTINCT pu_location_id, do_location_id, pickup_ts, dropoff_ts, pu_borough, pu_zone
    FROM zoned_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
),
gaps AS (
    SELECT *, date_diff('second', lag(pickup_ts) OVER route, pickup_ts) AS gap
    FROM rides
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts, dropoff_ts)
),
chained AS (
    SELECT *, count(*) FILTER (gap > 300) OVER route AS chain
    FROM gaps
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts, dropoff_ts)
),
chains AS (
    SELECT pu_location_id, pu_borough, pu_zone, do_location_id, chain, count(*) AS size
    FROM chained
    GROUP BY ALL
)
SELECT pu_location_id,
       pu_borough,
       pu_zone,
       sum(size)::BIGINT AS ride_count,
       sum(if(size > 1, size, 0))::BIGINT AS poolable_rides,
       sum(size // 2)::BIGINT AS saved_rides
FROM chains
GROUP BY ALL
