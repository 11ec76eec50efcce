-- Band means of the temperature-sensitive products as a cross-table.
SELECT product_name,
       max(mean) FILTER (band LIKE 'Cool%') AS cool_mean, max(mean) FILTER (band LIKE 'Moderate%') AS moderate_mean,
       max(mean) FILTER (band LIKE 'Hot%') AS hot_mean, max(mean) FILTER (band = 'Unknown') AS unknown_mean, max_diff
FROM product_band_means
JOIN product_band_extremes USING (product_name)
GROUP BY product_name, max_diff
