-- Each store's mean sales in the band of each coming daytime period.
WITH newest AS (
    SELECT city AS location, arg_max(forecast_response_id, response_id) AS forecast_response_id
    FROM resolve_forecasts
    JOIN locations USING (latitude, longitude)
    WHERE outcome = 'ok'
    GROUP BY city
), coming AS (
    SELECT store_id, position, p ->> 'name' AS period_name, celsius AS temperature_c,
           CASE WHEN celsius <= 0 THEN NULL
                WHEN celsius <= 25 THEN 'Cool (< 25°C)'
                WHEN celsius <= 30 THEN 'Moderate (25-30°C)'
                WHEN celsius <= 100 THEN 'Hot (> 30°C)' END AS band
    FROM newest
    JOIN forecast_listings USING (forecast_response_id)
    JOIN load_stores USING (location)
    WHERE position <= 5 AND celsius IS NOT NULL
)
SELECT store_id, position, period_name, temperature_c, count(cents) AS history_days,
       sum(cents) / (100 * count(cents)) AS expected_sales
FROM coming
LEFT JOIN store_days_in_cents USING (store_id, band)
GROUP BY ALL
