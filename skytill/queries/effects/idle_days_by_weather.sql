-- Each store's open days with weather, and those among them without a sale.
WITH periods AS (
    SELECT * FROM store_periods WHERE opened_on <= coalesce(closed_on, opened_on)
)
SELECT s.store_id, coalesce(w.rain_sum > 0, false) AS is_rainy, count(*) AS days,
       count(*) - count(cents) AS idle_days, coalesce(sum(cents), 0) / 100 / count(*) AS average_daily_sales
FROM load_stores s
JOIN load_daily_weather w ON w.city = s.location
LEFT JOIN store_days_in_cents d ON d.store_id = s.store_id AND d.date = w.date
WHERE cents IS NOT NULL OR coalesce((
    SELECT bool_or(w.date BETWEEN opened_on AND coalesce(closed_on, w.date))
    FROM periods p WHERE p.store_id = s.store_id), true)
GROUP BY 1, 2
