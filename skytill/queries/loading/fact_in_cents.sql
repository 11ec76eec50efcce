-- The fact table with its sales in cents.
SELECT date, store_id, location, region, store_size, product_id, product_name, category,
       sum(quantity)::BIGINT AS quantity, sum(cents) AS cents,
       temperature_max, temperature_min, rain_sum, precipitation_hours, is_rainy
FROM located_transactions
GROUP BY ALL
