-- Maximal runs of days on which a listed city has no weather.
WITH expected AS (
    SELECT city, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM load_daily_weather))::DATE
                     AS date
    FROM locations
), missing AS (
    SELECT city, date, date - row_number() OVER (PARTITION BY city ORDER BY date)::INT AS run
    FROM expected
    ANTI JOIN load_daily_weather USING (city, date)
)
SELECT city, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
FROM missing
GROUP BY city, run
