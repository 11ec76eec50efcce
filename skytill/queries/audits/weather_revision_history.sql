-- Each run of consecutive file versions that accept a city's day with the same values.
WITH versions AS (
    SELECT file_date AS date, written_at, row_number() OVER (PARTITION BY file_date ORDER BY written_at) AS number
    FROM (SELECT DISTINCT file_date, written_at FROM weather_records)
), sound AS (
    SELECT DISTINCT file_date AS date, written_at, city, nullif(region, '') AS region,
           CASE WHEN isfinite(temperature_max) THEN temperature_max END AS temperature_max,
           CASE WHEN isfinite(temperature_min) THEN temperature_min END AS temperature_min,
           CASE WHEN isfinite(rain_sum) THEN rain_sum END AS rain_sum,
           CASE WHEN isfinite(precipitation_hours) THEN precipitation_hours END AS precipitation_hours
    FROM weather_records
    WHERE weather_date = file_date AND length(city) BETWEEN 1 AND 100 AND coalesce(length(region), 0) <= 50
), accepted AS (
    SELECT * FROM sound JOIN versions USING (date, written_at)
    QUALIFY count(*) OVER (PARTITION BY date, written_at, city) = 1
), islands AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY date, city, region, temperature_max, temperature_min, rain_sum, precipitation_hours
        ORDER BY number) AS island
    FROM accepted
), runs AS (
    SELECT * EXCLUDE (written_at, number), min(written_at) AS valid_from, max(number) + 1 AS next_number
    FROM islands
    GROUP BY ALL
)
SELECT r.date, r.city, (row_number() OVER (PARTITION BY r.date, r.city ORDER BY valid_from))::INTEGER AS revision,
       r.region, r.temperature_max, r.temperature_min, r.rain_sum, r.precipitation_hours, valid_from,
       v.written_at AS valid_to,
       CASE WHEN a.city IS NOT NULL THEN 'changed' WHEN v.number IS NOT NULL THEN 'removed' END AS ended_by
FROM runs r
LEFT JOIN versions v ON v.date = r.date AND v.number = r.next_number
LEFT JOIN accepted a ON a.date = r.date AND a.number = r.next_number AND a.city = r.city
