WITH files AS (
    SELECT DISTINCT file_name FROM trip_csv_lines WHERE ends_with(file_name, '.csv')
)
SELECT file_name,
       count(width) AS data_lines,
       count(width) FILTER (width <> 17) AS wrong_width,
       count(width) FILTER (pickup_ts IS NULL OR dropoff_ts IS NULL) AS missing_time,
       count(width) FILTER (
           pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
           AND (year(pickup_ts) <> 2017 OR year(dropoff_ts) <> 2017)
       ) AS outside_year,
       count(width) FILTER (year(pickup_ts) = 2017 AND year(dropoff_ts) = 2017) AS kept
FROM files
LEFT JOIN parsed_trip_lines USING (file_name)
GROUP BY file_name
