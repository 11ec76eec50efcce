-- Sales and mean weather per region and date.
SELECT region, date, sum(cents) / 100 AS daily_sales, avg(temperature_max) AS avg_max_temp,
       avg(temperature_min) AS avg_min_temp, avg(rain_sum) AS avg_rain, bool_or(is_rainy) AS had_rain
FROM fact_in_cents
GROUP BY region, date
