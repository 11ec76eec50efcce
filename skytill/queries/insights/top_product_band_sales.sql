-- Band means of the five products with the widest spread.
SELECT product_name, band AS temperature_range, mean AS average_sales
FROM product_band_means
JOIN product_band_extremes USING (product_name)
WHERE rank <= 5
