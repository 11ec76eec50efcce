-- Transactions with their amount in cents, their store, their product and their weather.
SELECT t.*, round(t.total_amount * 100)::BIGINT AS cents, s.location, s.region, s.size AS store_size,
       p.product_name, p.category, p.temperature_sensitivity, p.rainfall_sensitivity,
       w.temperature_max, w.temperature_min, w.rain_sum, w.precipitation_hours,
       CASE WHEN w.city IS NOT NULL THEN coalesce(w.rain_sum > 0, false) END AS is_rainy
FROM load_transactions t
JOIN load_stores s USING (store_id)
JOIN load_products p USING (product_id)
LEFT JOIN load_daily_weather w ON w.date = t.date AND w.city = s.location
