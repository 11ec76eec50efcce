-- The fields of every readable per-city JSON file.
WITH json_files AS (
    SELECT try_cast(regexp_extract(file_path, '^weather/(\d{4}-\d\d-\d\d)/[^/]+\.json$', 1) AS DATE) AS file_date,
           CASE WHEN json_valid(file_text) THEN file_text END AS body
    FROM landed_files
)
SELECT file_date, try_cast(body ->> 'date' AS DATE) AS date, body ->> 'city' AS city, body ->> 'region' AS region,
       try_cast(body ->> 'temperature_max' AS DOUBLE) AS temperature_max,
       try_cast(body ->> 'temperature_min' AS DOUBLE) AS temperature_min,
       try_cast(body ->> 'rain_sum' AS DOUBLE) AS rain_sum,
       try_cast(body ->> 'precipitation_hours' AS DOUBLE) AS precipitation_hours
FROM json_files
WHERE file_date IS NOT NULL AND json_type(body) = 'OBJECT'
  AND (body ->> 'date') IS NOT DISTINCT FROM try_cast(body ->> 'date' AS DATE)::VARCHAR
  AND list_has_all(['NULL', 'VARCHAR'], json_type(body, ['$.city', '$.region']))
  AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'],
                   json_type(body, ['$.temperature_max', '$.temperature_min', '$.rain_sum', '$.precipitation_hours']))
