-- Every list entry of the final report, with the lines that the text form prints for it.
WITH items AS (
    SELECT 'regional_findings' AS section, row_number() OVER (ORDER BY region) AS position,
           region AS subject, impact AS statement, ['- Region ' || region || ': ' || impact] AS lines
    FROM region_rain_findings
    UNION ALL
    SELECT 'temperature_sensitive_products', row_number() OVER (ORDER BY rank), product, sales_difference_percentage,
           ['- ' || product || ': Best at ' || best_temperature || ', worst at ' || worst_temperature
            || ', difference ' || sales_difference_percentage]
    FROM temperature_sensitive_products
    UNION ALL
    SELECT 'rainfall_sensitive_products', position, product, sales_difference_percentage,
           ['- ' || product || ': Performs better on ' || performs_better_on
            || ', difference ' || sales_difference_percentage]
    FROM rainfall_sensitive_products
    UNION ALL
    SELECT 'store_size_findings', row_number() OVER (ORDER BY store_size), store_size, rainy_days_impact,
           ['- ' || store_size || ' stores: ' || rainy_days_impact,
            '  + Best at: ' || best_temperature_range || ', worst at: ' || worst_temperature_range]
    FROM store_size_findings
    UNION ALL SELECT 'conclusions', 1, title, content, ['### ' || title, content] FROM region_conclusion
    UNION ALL SELECT 'conclusions', 2, title, content, ['### ' || title, content] FROM product_conclusion
    UNION ALL SELECT 'conclusions', 3, title, content, ['### ' || title, content] FROM size_conclusion
)
SELECT *
FROM items
WHERE position <= 3 OR section NOT LIKE '%products'
