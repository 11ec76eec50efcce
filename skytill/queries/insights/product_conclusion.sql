-- The conclusion on the first product of each list.
SELECT 'Weather-Sensitive Products' AS title,
       concat('Weather-sensitive products: ',
              (SELECT product || ' has the best sales in ' || best_temperature || ' conditions and the lowest in '
                      || worst_temperature || ' conditions, with a difference of '
                      || sales_difference_percentage || '. '
               FROM temperature_sensitive_products ORDER BY rank LIMIT 1),
              (SELECT product || ' performs better on ' || performs_better_on || ' with a difference of '
                      || sales_difference_percentage || '.'
               FROM rainfall_sensitive_products WHERE position = 1)) AS content
