-- Rain-sensitive products whose sales change by more than a tenth, numbered by name.
SELECT row_number() OVER (ORDER BY subject)::INT AS position, subject AS product,
       if(gain > 0, 'rainy days', 'non-rainy days') AS performs_better_on, change_pct,
       change_text AS sales_difference_percentage
FROM rain_comparisons
WHERE kind = 'product' AND base > 0 AND abs(gain) * 10 > base
