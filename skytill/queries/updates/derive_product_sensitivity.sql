-- Each product's changes with rain and temperature, and the labels that they earn.
WITH by_rain AS (
    SELECT product_id, sum(cents) FILTER (NOT is_rainy) * count(*) FILTER (is_rainy) AS base,
           sum(cents) FILTER (is_rainy) * count(*) FILTER (NOT is_rainy) - base AS gain
    FROM product_days_in_cents
    GROUP BY product_id
), band_totals AS (
    SELECT product_id, sum(cents) AS total, count(*) AS days
    FROM product_days_in_cents
    WHERE band <> 'Unknown'
    GROUP BY product_id, band
), by_band AS (
    SELECT product_id, first(b ORDER BY total / days DESC) AS best, first(b ORDER BY total / days) AS worst
    FROM band_totals b
    GROUP BY product_id
    HAVING count(*) >= 2
), changes AS (
    SELECT product_id, CASE WHEN base > 0 THEN gain * 100 / base END AS rain_change_pct,
           CASE WHEN worst.total > 0
                THEN (best.total * worst.days - worst.total * best.days) * 100 / (worst.total * best.days)
           END AS temperature_change_pct
    FROM load_products
    LEFT JOIN by_rain USING (product_id)
    LEFT JOIN by_band USING (product_id)
)
SELECT *, if(abs(rain_change_pct) > 10, 'High', 'medium') AS rainfall_sensitivity,
       if(abs(temperature_change_pct) > 10, 'High', 'medium') AS temperature_sensitivity
FROM changes
