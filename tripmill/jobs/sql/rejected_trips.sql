SELECT *,
       CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'missing_time'
            ELSE 'outside_year' END AS reason
FROM (SELECT * FROM trips EXCEPT ALL SELECT * FROM clean_trips)
