SELECT *,
       month(pickup_ts)::INT AS pu_month,
       day(pickup_ts)::INT AS pu_day,
       dayname(pickup_ts) AS pu_weekday,
       hour(pickup_ts)::INT AS pu_hour,
       minute(pickup_ts)::INT AS pu_minute,
       month(dropoff_ts)::INT AS do_month,
       day(dropoff_ts)::INT AS do_day,
       dayname(dropoff_ts) AS do_weekday,
       hour(dropoff_ts)::INT AS do_hour,
       minute(dropoff_ts)::INT AS do_minute,
       date_diff('second', pickup_ts, dropoff_ts) AS trip_duration
FROM zoned_trips
