-- Sales and units per store and date.
SELECT store_id, location, region, store_size, date, is_rainy, temperature_max,
       cents / 100 AS daily_sales, units AS daily_units
FROM store_days_in_cents
