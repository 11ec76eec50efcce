-- Mean sales per store-day for each store size, in all three bands.
WITH labelled AS (
    SELECT *, unnest(['Cool (< 25°C)', 'Moderate (25-30°C)', 'Hot (> 30°C)']) AS temperature_range
    FROM store_days_in_cents
    WHERE store_size IS NOT NULL AND band IS NOT NULL
)
SELECT store_size, temperature_range,
       sum(cents) FILTER (band = temperature_range) / (100 * count(*) FILTER (band = temperature_range))
           AS average_daily_sales
FROM labelled
GROUP BY store_size, temperature_range
