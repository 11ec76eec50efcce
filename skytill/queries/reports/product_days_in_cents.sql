-- Product-days with their sales in cents and the label of their temperature band.
SELECT product_id, product_name, category, temperature_sensitivity, rainfall_sensitivity,
       date, is_rainy, temperature_max,
       CASE WHEN temperature_max IS NULL THEN 'Unknown'
            WHEN temperature_max <= 0 THEN NULL
            WHEN temperature_max <= 25 THEN 'Cool (< 25°C)'
            WHEN temperature_max <= 30 THEN 'Moderate (25-30°C)'
            WHEN temperature_max <= 100 THEN 'Hot (> 30°C)' END AS band,
       sum(quantity)::BIGINT AS units, sum(cents) AS cents
FROM located_transactions
GROUP BY ALL
