-- One finding on rain per region.
SELECT subject AS region, impact, change_pct, dry_mean AS average_sales_no_rain,
       rainy_mean AS average_sales_with_rain, note
FROM rain_comparisons
WHERE kind = 'region'
