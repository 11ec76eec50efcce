-- The stream ends where the batch collector does.
SELECT * FROM collect_daily_weather
