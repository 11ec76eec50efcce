-- Rainy store-days against the store's dry days of the same weekday.
WITH compared AS (
    SELECT *, avg(cents) FILTER (NOT is_rainy) OVER (PARTITION BY store_id, isodow(date)) / 100 AS expected
    FROM store_days_in_cents
)
SELECT store_id, count(*) AS rainy_days, sum(cents) / 100 AS actual_sales, fsum(expected) AS expected_sales,
       (actual_sales - expected_sales) / nullif(expected_sales, 0) * 100 AS change_pct
FROM compared
WHERE is_rainy AND expected IS NOT NULL
GROUP BY store_id
