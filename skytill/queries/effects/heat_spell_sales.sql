-- Runs of three or more hot days with the sales made during them.
WITH hot_days AS (
    SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INT AS run
    FROM load_daily_weather
    WHERE temperature_max > 30 AND temperature_max <= 100
), spells AS (
    SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
           max(temperature_max) AS peak_temperature
    FROM hot_days
    GROUP BY city, run
    HAVING count(*) >= 3
)
SELECT s.*, count(cents) AS store_days, coalesce(sum(cents), 0) / 100 AS total_sales,
       sum(cents) / 100 / count(cents) AS average_daily_sales
FROM spells s
LEFT JOIN store_days_in_cents d ON d.location = s.city AND d.date BETWEEN s.start_date AND s.end_date
GROUP BY ALL
