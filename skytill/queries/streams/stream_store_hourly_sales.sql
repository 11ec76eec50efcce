-- Accepted lines per store and clock hour.
SELECT store_id, date_trunc('hour', sold_time) AS hour_start,
       CASE WHEN w.city IS NOT NULL THEN coalesce(w.rain_sum > 0, false) END AS is_rainy,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity, sum(cents) / 100 AS total_sales
FROM judged_lines
JOIN load_stores s USING (store_id)
LEFT JOIN load_daily_weather w ON w.city = s.location AND w.date = sold_time::DATE
WHERE reason IS NULL
GROUP BY ALL
