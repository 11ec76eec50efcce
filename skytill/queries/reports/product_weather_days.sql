-- Units and sales per product, date and weather met.
SELECT * EXCLUDE (band, units, cents), units AS total_quantity, cents / 100 AS total_sales
FROM product_days_in_cents
