-- Each weather row's place in key order.
SELECT row_number() OVER (ORDER BY date, city) AS id, date, city
FROM load_daily_weather
