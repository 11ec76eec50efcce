-- Store-days with their sales in cents and the label of their temperature band.
SELECT store_id, location, region, store_size, date, is_rainy,
       temperature_max, temperature_min, rain_sum, precipitation_hours,
       CASE WHEN temperature_max <= 0 THEN NULL
            WHEN temperature_max <= 25 THEN 'Cool (< 25°C)'
            WHEN temperature_max <= 30 THEN 'Moderate (25-30°C)'
            WHEN temperature_max <= 100 THEN 'Hot (> 30°C)' END AS band,
       sum(cents) AS cents, sum(quantity)::BIGINT AS units
FROM fact_in_cents
GROUP BY ALL
