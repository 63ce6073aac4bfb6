WITH split AS (
    SELECT file_name,
           [
               nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
           ] AS f
    FROM zone_csv_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS location_id,
       f[2] AS borough,
       f[3] AS zone,
       f[4] AS service_zone
FROM split
