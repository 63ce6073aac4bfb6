WITH split AS (
    SELECT file_name,
           [
               nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
           ] AS f
    FROM trip_csv_lines
    WHERE ends_with(file_name, '.csv') AND regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
readings AS (
    SELECT *,
           [try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT) FOR v IN f] AS whole,
           [try_cast(regexp_extract(v, '^([+-]?(\d+\.?\d*|\.\d+))[dDfF]?$', 1) AS DOUBLE)
            FOR v IN f] AS amount,
           [
               try_strptime(
                   regexp_extract(v, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'), '%Y-%m-%d %H:%M:%S'
               )
               FOR v IN f
           ] AS moment
    FROM split
)
SELECT file_name,
       len(f) AS width,
       try_cast(whole[1] AS INT) AS vendor_id,
       moment[2] AS pickup_ts,
       moment[3] AS dropoff_ts,
       try_cast(whole[4] AS INT) AS passenger_count,
       amount[5] AS trip_distance,
       try_cast(whole[6] AS INT) AS rate_code_id,
       f[7] AS store_and_fwd_flag,
       whole[8] AS pu_location_id,
       whole[9] AS do_location_id,
       try_cast(whole[10] AS INT) AS payment_type,
       amount[11] AS fare_amount,
       amount[12] AS extra,
       amount[13] AS mta_tax,
       amount[14] AS tip_amount,
       amount[15] AS tolls_amount,
       amount[16] AS improvement_surcharge,
       amount[17] AS total_amount
FROM readings
