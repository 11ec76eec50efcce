-- Mean sales by yesterday's and today's rain.
WITH means AS (
    SELECT d.region, coalesce(w.rain_sum > 0, false) AS rained_day_before, is_rainy, count(*) AS store_days,
           sum(cents) / (100 * count(*)) AS average_daily_sales
    FROM store_days_in_cents d
    JOIN load_daily_weather w ON w.city = d.location AND w.date = d.date - 1
    WHERE d.region IS NOT NULL AND is_rainy IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, (m.average_daily_sales - b.average_daily_sales) / nullif(b.average_daily_sales, 0) * 100 AS change_pct
FROM means m
LEFT JOIN means b ON b.region = m.region AND NOT b.rained_day_before AND NOT b.is_rainy
