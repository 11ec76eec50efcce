-- Mean and total sales of each region's rainy and dry days.
SELECT region, had_rain, sum(cents) / (100 * count(*)) AS average_daily_sales, sum(cents) / 100 AS total_sales,
       count(*) AS number_of_days
FROM region_days_in_cents
GROUP BY region, had_rain
