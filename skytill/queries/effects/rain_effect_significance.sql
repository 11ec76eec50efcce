-- Welch's test of rainy against dry store-days per region and category.
WITH observations AS (
    SELECT region, category, store_id, date, is_rainy, sum(cents) / 100 AS sales
    FROM fact_in_cents
    WHERE region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT region, category, count(*) FILTER (is_rainy) AS n_rainy, count(*) FILTER (NOT is_rainy) AS n_dry,
           favg(sales) FILTER (is_rainy) - favg(sales) FILTER (NOT is_rainy) AS mean_difference,
           var_samp(sales) FILTER (is_rainy) / n_rainy AS a, var_samp(sales) FILTER (NOT is_rainy) / n_dry AS b
    FROM observations
    GROUP BY region, category
)
SELECT region, category, n_rainy, n_dry, mean_difference, sqrt(a + b) AS std_error,
       CASE WHEN a + b > 0 THEN mean_difference / sqrt(a + b) END AS t_statistic,
       CASE WHEN a + b > 0 THEN (a + b) ** 2 / (a ** 2 / (n_rainy - 1) + b ** 2 / (n_dry - 1)) END
           AS degrees_of_freedom
FROM sides
WHERE n_rainy >= 2 AND n_dry >= 2
