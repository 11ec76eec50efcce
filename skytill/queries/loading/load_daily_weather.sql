-- The one sound row of each date and city.
SELECT * EXCLUDE (reason)
FROM judged_weather
WHERE reason IS NULL
