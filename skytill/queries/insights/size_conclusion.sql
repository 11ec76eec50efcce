-- The conclusion on small and large stores.
WITH compared AS (
    SELECT first(f) FILTER (store_size = 'Small') AS s, first(f) FILTER (store_size = 'Large') AS l
    FROM store_size_findings f
)
SELECT 'Store Performance by Size in Different Weather Conditions' AS title,
       concat('Store performance by size: ',
              'Small stores have ' || s.rainy_days_impact || ' while large stores have ' || l.rainy_days_impact || '. ',
              'Small stores perform best in ' || s.best_temperature_range
              || ' temperature conditions, while large stores perform best in ' || l.best_temperature_range
              || ' conditions.') AS content
FROM compared
