-- Loaded weather overlaid with collected weather.
SELECT s.*, CASE WHEN t.city IS NULL THEN 'inserted' WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END
                AS action
FROM collect_daily_weather s
LEFT JOIN load_daily_weather t ON t.date = s.date AND t.city = s.city
UNION ALL
SELECT *, 'unchanged'
FROM load_daily_weather
ANTI JOIN collect_daily_weather USING (date, city)
