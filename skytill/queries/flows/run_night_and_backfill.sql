-- Each day's attempts, weather and sales after fetching the last answered day, and then all others.
WITH fetched AS (
    SELECT *, if(date = (SELECT max(request_date) FROM weather_responses), 'night', 'backfill') AS fetched_by
    FROM fetch_and_collect_weather
), collected AS (
    SELECT unnest(list_distinct([fetched_by, 'backfill'])) AS run_name, date, city, rain_sum
    FROM fetched
    WHERE outcome = 'collected'
), delivered AS (
    SELECT unnest(['night', 'backfill']) AS run_name, date, city, rain_sum FROM load_daily_weather
), stored_weather AS (
    SELECT run_name, date, city, coalesce(rain_sum > 0, false) AS is_rainy
    FROM (SELECT * FROM collected UNION ALL SELECT * FROM delivered ANTI JOIN collected USING (run_name, date))
), weather_days AS (
    SELECT run_name, date, count(*) AS weather_rows, count(*) FILTER (is_rainy) AS rainy_cities
    FROM stored_weather
    GROUP BY ALL
), sales_days AS (
    SELECT run_name, date, sum(cents) FILTER (is_rainy) AS rainy, sum(cents) FILTER (NOT is_rainy) AS dry,
           sum(cents) FILTER (is_rainy IS NULL) AS bare
    FROM (SELECT unnest(['night', 'backfill']) AS run_name, date, location AS city, cents FROM fact_in_cents)
    LEFT JOIN stored_weather USING (run_name, date, city)
    GROUP BY ALL
), tries AS (
    SELECT fetched_by AS run_name, date, sum(attempts)::BIGINT AS attempts FROM fetched GROUP BY ALL
)
SELECT run_name, date, coalesce(attempts, 0) AS attempts, coalesce(weather_rows, 0) AS weather_rows,
       coalesce(rainy_cities, 0) AS rainy_cities, coalesce(rainy, 0) / 100 AS rainy_sales,
       coalesce(dry, 0) / 100 AS dry_sales, coalesce(bare, 0) / 100 AS no_weather_sales
FROM weather_days
FULL JOIN sales_days USING (run_name, date)
LEFT JOIN tries USING (run_name, date)
