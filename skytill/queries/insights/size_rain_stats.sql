-- Sales and units per store-day, by store size and rain.
SELECT store_size, is_rainy, sum(cents) / (100 * count(*)) AS average_daily_sales, sum(cents) / 100 AS total_sales,
       count(*) AS store_days, sum(units) / count(*) AS average_daily_units, sum(units)::BIGINT AS total_units
FROM store_days_in_cents
WHERE store_size IS NOT NULL AND is_rainy IS NOT NULL
GROUP BY store_size, is_rainy
