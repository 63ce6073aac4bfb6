SELECT * REPLACE (nullif(pu_borough, '') AS pu_borough, nullif(pu_zone, '') AS pu_zone)
FROM pickup_zones
