-- Units and sales per product name and temperature band.
SELECT product_name AS product, category, temperature_sensitivity, band AS temperature_range,
       sum(units) / count(*) AS average_daily_quantity, sum(units)::BIGINT AS total_quantity,
       sum(cents) / (100 * count(*)) AS average_daily_sales, sum(cents) / 100 AS total_sales
FROM product_days_in_cents
WHERE product_name IS NOT NULL AND category IS NOT NULL AND temperature_sensitivity IS NOT NULL AND band IS NOT NULL
GROUP BY ALL
