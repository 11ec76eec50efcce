-- One request per location and day of the default range.
WITH city_dates AS (
    SELECT *, DATE '2024-01-01' + unnest(range(182))::INT AS date
    FROM locations
)
SELECT city, date, replace(lower(city), ' ', '_') AS city_slug,
       printf('https://weather.invalid/v1/forecast?latitude=%.4f&longitude=%.4f', latitude, longitude)
       || '&daily=temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours'
       || '&timezone=Asia/Ho_Chi_Minh&start_date=' || date || '&end_date=' || date AS url
FROM city_dates
