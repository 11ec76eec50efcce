-- The distinct store rows with the reason for refusing each, if any.
WITH distinct_stores AS (
    SELECT DISTINCT store_id, nullif(store_name, '') AS store_name, nullif(city, '') AS location,
           nullif(country, '') AS region, nullif(number_of_employees, '') AS size,
           nullif(zip_code, '') AS opening_date
    FROM raw_stores
)
SELECT *, CASE WHEN store_id IS NULL THEN 'missing_key'
               WHEN count(*) OVER (PARTITION BY store_id) > 1 THEN 'conflicting_key'
               WHEN length(store_name) > 100 OR length(location) > 100 OR length(region) > 50
                    OR length(size) > 20 OR length(opening_date) > 20 THEN 'too_long' END AS reason
FROM distinct_stores
