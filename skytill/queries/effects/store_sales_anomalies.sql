-- Store-days more than three deviations from their last four weeks, decided in whole numbers.
WITH histories AS (
    SELECT *, count(*) OVER recent AS n, sum(cents) OVER recent AS total, sum(cents * cents) OVER recent AS squares
    FROM store_days_in_cents
    WHERE is_rainy IS NOT NULL
    WINDOW recent AS (PARTITION BY store_id, is_rainy ORDER BY date
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), scaled AS (
    SELECT *, n * cents - total AS excess, n * squares - total * total AS spread FROM histories
)
SELECT store_id, date, is_rainy, cents / 100 AS daily_sales, n AS history_days, total / (100 * n) AS expected_sales,
       excess / sqrt(n * spread / (n - 1)) AS z_score
FROM scaled
WHERE n >= 7 AND spread > 0 AND excess * excess * (n - 1) > 9 * n * spread
