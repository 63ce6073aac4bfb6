SELECT pu_location_id,
       do_location_id,
       count(*) AS trip_estimate,
       sum(count(*)) OVER ()::BIGINT AS routed_trips
FROM clean_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
QUALIFY trip_estimate * 1000 >= routed_trips
