-- The best and worst band of each temperature-sensitive product name, ranked by their distance.
WITH extremes AS (
    SELECT product_name, first(m ORDER BY mean DESC, band) AS best, first(m ORDER BY mean, band) AS worst
    FROM product_band_means m
    GROUP BY product_name
), spreads AS (
    SELECT *, best.total * worst.days - worst.total * best.days AS gain,
           gain / (100 * best.days * worst.days) AS max_diff
    FROM extremes
)
SELECT *, row_number() OVER (ORDER BY max_diff DESC, product_name)::INT AS rank
FROM spreads
