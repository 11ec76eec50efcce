-- All sixteen roll-ups of region, category, store size and rain.
SELECT grouping(region, category, store_size, is_rainy)::INT AS rolled_up, region, category, store_size, is_rainy,
       sum(cents) / 100 AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT (store_id, date)) AS store_days, total_sales / store_days AS sales_per_store_day
FROM fact_in_cents
GROUP BY CUBE (region, category, store_size, is_rainy)
HAVING count(*) > 0
