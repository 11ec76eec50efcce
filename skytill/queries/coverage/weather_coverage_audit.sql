-- Each store's days and sales by why they did or did not find weather.
WITH explained AS (
    SELECT *, CASE WHEN is_rainy IS NOT NULL THEN 'matched'
                   WHEN location IS NULL THEN 'no_location'
                   WHEN location NOT IN (SELECT city FROM load_daily_weather) THEN 'unknown_city'
                   WHEN date NOT IN (SELECT date FROM load_daily_weather) THEN 'day_missing'
                   ELSE 'city_day_missing' END AS cause
    FROM fact_in_cents
)
SELECT store_id, location, cause, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
       sum(cents) / 100 AS total_sales
FROM explained
GROUP BY ALL
