-- One finding per store size, on rain and on temperature.
WITH met AS (
    SELECT *, strpos('CMH', temperature_range[1]) AS warmth
    FROM size_band_means
    WHERE average_daily_sales IS NOT NULL
), extremes AS (
    SELECT store_size AS subject,
           first(temperature_range ORDER BY average_daily_sales DESC, warmth) AS best_temperature_range,
           first(temperature_range ORDER BY average_daily_sales, warmth) AS worst_temperature_range
    FROM met
    GROUP BY store_size
)
SELECT subject AS store_size, impact AS rainy_days_impact, change_pct, dry_mean AS average_sales_no_rain,
       rainy_mean AS average_sales_with_rain, note, best_temperature_range, worst_temperature_range
FROM rain_comparisons
LEFT JOIN extremes USING (subject)
WHERE kind = 'size'
