-- The regional findings when each collected date replaces that date's delivered weather.
WITH nightly_weather AS (
    SELECT * FROM collect_daily_weather
    UNION ALL
    SELECT * FROM load_daily_weather WHERE date NOT IN (SELECT date FROM collect_daily_weather)
), nightly_days AS (
    SELECT f.region, sum(cents) AS cents,
           bool_or(CASE WHEN w.city IS NOT NULL THEN coalesce(w.rain_sum > 0, false) END) AS had_rain
    FROM fact_in_cents f
    LEFT JOIN nightly_weather w ON w.date = f.date AND w.city = f.location
    GROUP BY f.region, f.date
), sides AS (
    SELECT region,
           sum(cents) FILTER (NOT had_rain) AS dry_cents, count(*) FILTER (NOT had_rain) AS dry_rows,
           sum(cents) FILTER (had_rain) AS rainy_cents, count(*) FILTER (had_rain) AS rainy_rows,
           nullif(dry_cents * rainy_rows, 0) AS base, rainy_cents * dry_rows - base AS gain,
           ((abs(gain) * 100000 // abs(base) + 5) // 10)::BIGINT AS hundredths
    FROM nightly_days
    WHERE region IS NOT NULL AND had_rain IS NOT NULL
    GROUP BY region
)
SELECT region,
       coalesce(printf('Sales %s by %d.%02d%% on rainy days', if(gain / base > 0, 'increase', 'decrease'),
                       hundredths // 100, hundredths % 100),
                'Insufficient data to determine rain impact') AS impact,
       gain * 100 / base AS change_pct,
       CASE WHEN base IS NOT NULL THEN dry_cents / (100 * dry_rows) END AS average_sales_no_rain,
       CASE WHEN base IS NOT NULL THEN rainy_cents / (100 * rainy_rows) END AS average_sales_with_rain,
       CASE WHEN base IS NULL THEN 'Missing data for either rainy or non-rainy conditions' END AS note
FROM sides
