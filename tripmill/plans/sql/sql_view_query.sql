SELECT 'timed_trips' AS view_name,
       count(*) AS row_count,
       17 AS column_count,
       count(DISTINCT pu_location_id) AS location_count
FROM trips
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
UNION ALL
SELECT 'zone_lookup', count(*), 4, count(DISTINCT location_id)
FROM zones
UNION ALL
SELECT 'trip_data', count(*), 32, count(DISTINCT pu_location_id)
FROM enriched_trips
