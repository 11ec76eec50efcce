-- Those of the five widest spreads whose worst mean is positive.
WITH leaders AS (
    SELECT *, ((gain * 100000 // (worst.total * best.days) + 5) // 10)::BIGINT AS hundredths
    FROM product_band_extremes
    WHERE rank <= 5 AND worst.total > 0
)
SELECT rank, product_name AS product, best.band AS best_temperature, worst.band AS worst_temperature,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS sales_difference_percentage
FROM leaders
