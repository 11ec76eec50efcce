-- Total sales and the mean per calendar day, by store size and rain.
SELECT store_size, is_rainy, sum(cents) / 100 AS total_sales, count(DISTINCT date) AS number_of_days,
       sum(cents) / (100 * number_of_days) AS avg_daily_sales
FROM fact_in_cents
GROUP BY store_size, is_rainy
