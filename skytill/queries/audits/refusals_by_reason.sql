-- The number of refused rows per input and reason.
WITH reasons(table_name, reason) AS (
    SELECT 'raw_stores', reason FROM judged_stores
    UNION ALL SELECT 'raw_products', reason FROM judged_products
    UNION ALL SELECT 'weather_records', reason FROM judged_weather
    UNION ALL SELECT 'invoice_lines', reason FROM judged_lines
)
SELECT table_name, reason, count(*) AS row_count
FROM reasons
WHERE reason IS NOT NULL
GROUP BY ALL
