-- Sales and units by category, product name and report band.
SELECT category, product_name,
       CASE WHEN temperature_max < 25 THEN 'Cool (< 25°C)'
            WHEN temperature_max <= 30 THEN 'Moderate (25-30°C)'
            ELSE 'Hot (> 30°C)' END AS temperature_range,
       sum(cents) / 100 AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM fact_in_cents
GROUP BY ALL
