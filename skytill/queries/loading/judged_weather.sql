-- The distinct rows of each day's newest file with the reason for refusing each, if any.
WITH distinct_rows AS (
    SELECT DISTINCT file_date AS date, nullif(city, '') AS city, nullif(region, '') AS region,
           CASE WHEN isfinite(temperature_max) THEN temperature_max END AS temperature_max,
           CASE WHEN isfinite(temperature_min) THEN temperature_min END AS temperature_min,
           CASE WHEN isfinite(rain_sum) THEN rain_sum END AS rain_sum,
           CASE WHEN isfinite(precipitation_hours) THEN precipitation_hours END AS precipitation_hours,
           weather_date,
           CASE WHEN weather_date IS DISTINCT FROM file_date THEN 'wrong_day'
                WHEN coalesce(city, '') = '' THEN 'missing_key'
                WHEN length(city) > 100 OR length(region) > 50 THEN 'too_long' END AS fault
    FROM newest_weather_records
)
SELECT * EXCLUDE (weather_date, fault),
       coalesce(fault, CASE WHEN count(*) OVER (PARTITION BY date, city, fault) > 1 THEN 'conflicting_key' END)
           AS reason
FROM distinct_rows
