-- The values of three fact columns with their row counts.
WITH cells AS (
    SELECT unnest(['region', 'store_size', 'is_rainy']) AS column_name,
           unnest([region, store_size, is_rainy::VARCHAR]) AS column_value
    FROM fact_in_cents
)
SELECT column_name, column_value, count(*) AS row_count
FROM cells
GROUP BY ALL
