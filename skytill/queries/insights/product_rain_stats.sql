-- Units and sales per product name and rain flag.
SELECT product_name AS product, category, rainfall_sensitivity, is_rainy,
       sum(units) / count(*) AS average_daily_quantity, sum(units)::BIGINT AS total_quantity,
       sum(cents) / (100 * count(*)) AS average_daily_sales, sum(cents) / 100 AS total_sales
FROM product_days_in_cents
WHERE product_name IS NOT NULL AND category IS NOT NULL AND rainfall_sensitivity IS NOT NULL AND is_rainy IS NOT NULL
GROUP BY ALL
