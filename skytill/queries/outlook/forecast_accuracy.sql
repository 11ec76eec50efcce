-- Errors of daytime forecasts by days of lead.
WITH served AS (
    SELECT DISTINCT forecast_url, city FROM resolve_forecasts JOIN locations USING (latitude, longitude)
), predictions AS (
    SELECT *, try_cast(p ->> 'startTime' AS TIMESTAMP)::DATE AS date
    FROM forecast_listings
    WHERE strftime(try_cast(p ->> 'startTime' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = (p ->> 'startTime')
), misses AS (
    SELECT (date - fetched_at::DATE)::INT AS lead_days, celsius - temperature_max AS miss
    FROM predictions
    JOIN served USING (forecast_url)
    JOIN load_daily_weather USING (date, city)
)
SELECT lead_days, count(*) AS periods, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses
WHERE miss IS NOT NULL
GROUP BY lead_days
