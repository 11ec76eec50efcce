-- Linear and rank correlation of store-day sales with each measure.
WITH readings AS (
    SELECT region, cents, unnest(['temperature_max', 'temperature_min', 'rain_sum', 'precipitation_hours']) AS measure,
           unnest([temperature_max, temperature_min, rain_sum, precipitation_hours]) AS x
    FROM store_days_in_cents
    WHERE region IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY region, measure ORDER BY cents)
               + (count(*) OVER (PARTITION BY region, measure, cents) - 1) / 2 AS sales_rank,
           rank() OVER (PARTITION BY region, measure ORDER BY x)
               + (count(*) OVER (PARTITION BY region, measure, x) - 1) / 2 AS x_rank
    FROM readings
    WHERE x IS NOT NULL
)
SELECT region, measure, count(*) AS store_days,
       CASE WHEN min(x) < max(x) AND min(cents) < max(cents) THEN corr(cents, x) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(cents) < max(cents) THEN corr(sales_rank, x_rank) END AS spearman
FROM ranked
GROUP BY region, measure
