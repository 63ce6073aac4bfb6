WITH leaving AS (
    SELECT pu_location_id AS location_id,
           date_trunc('hour', pickup_ts) AS hour_start,
           count(*) AS n
    FROM clean_trips
    GROUP BY ALL
),
arriving AS (
    SELECT do_location_id AS location_id,
           date_trunc('hour', dropoff_ts) AS hour_start,
           count(*) AS n
    FROM clean_trips
    GROUP BY ALL
)
SELECT location_id,
       hour_start,
       coalesce(leaving.n, 0) AS pickups,
       coalesce(arriving.n, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM leaving
FULL JOIN arriving USING (location_id, hour_start)
WHERE location_id IS NOT NULL
