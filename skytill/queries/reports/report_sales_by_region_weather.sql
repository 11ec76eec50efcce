-- Total sales and the mean per fact row, by region and rain.
SELECT region, is_rainy, sum(cents) / 100 AS total_sales, sum(cents) / (100 * count(*)) AS avg_sales
FROM fact_in_cents
GROUP BY region, is_rainy
