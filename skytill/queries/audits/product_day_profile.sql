-- Counts, spread and exact quartiles of three product-day columns.
WITH profiled(column_name) AS (
    VALUES ('temperature_max'), ('total_quantity'), ('total_sales')
), cells AS (
    SELECT unnest(['temperature_max', 'total_quantity', 'total_sales']) AS column_name,
           unnest([temperature_max, total_quantity, total_sales]) AS x, date
    FROM product_weather_days
)
SELECT column_name, count(x) AS value_count, count(date) - count(x) AS null_count, favg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM profiled
LEFT JOIN cells USING (column_name)
GROUP BY column_name
