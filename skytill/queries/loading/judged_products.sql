-- The distinct product rows with the reason for refusing each, if any.
WITH distinct_products AS (
    SELECT DISTINCT product_id, nullif(description_en, '') AS product_name, nullif(category, '') AS category,
           CASE WHEN NOT isnan(production_cost) THEN production_cost END AS price,
           nullif(temperature_sensitivity, '') AS temperature_sensitivity,
           nullif(rainfall_sensitivity, '') AS rainfall_sensitivity
    FROM raw_products
)
SELECT *, CASE WHEN product_id IS NULL THEN 'missing_key'
               WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'conflicting_key'
               WHEN length(product_name) > 100 OR length(category) > 50
                    OR length(temperature_sensitivity) > 20 OR length(rainfall_sensitivity) > 20 THEN 'too_long'
          END AS reason
FROM distinct_products
