-- Sales per date, store and product with that day's weather.
SELECT date, store_id, location, region, store_size, product_id, product_name, category, quantity,
       cents / 100 AS total_sales, temperature_max, temperature_min, rain_sum, precipitation_hours, is_rainy
FROM fact_in_cents
