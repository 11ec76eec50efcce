-- Keys on more than one raw row.
SELECT 'raw_stores' AS table_name, store_id::VARCHAR AS key_text, count(*) AS row_count,
       count(DISTINCT s) AS distinct_rows
FROM raw_stores s WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products', product_id::VARCHAR, count(*), count(DISTINCT p)
FROM raw_products p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'weather_records', file_date || '|' || city, count(*), count(DISTINCT w)
FROM newest_weather_records w WHERE city IS NOT NULL GROUP BY file_date, city HAVING count(*) > 1
