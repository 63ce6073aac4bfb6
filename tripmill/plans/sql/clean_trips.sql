SELECT *
FROM trips
WHERE year(pickup_ts) = 2017 AND year(dropoff_ts) = 2017
