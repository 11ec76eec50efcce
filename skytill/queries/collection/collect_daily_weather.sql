-- The latest usable answer of each city and day.
SELECT request_date AS date, city, region,
       (arrays[1] ->> 0)::DOUBLE AS temperature_max, (arrays[2] ->> 0)::DOUBLE AS temperature_min,
       (arrays[3] ->> 0)::DOUBLE AS rain_sum, (arrays[4] ->> 0)::DOUBLE AS precipitation_hours
FROM judged_weather_answers
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY request_date, city ORDER BY fetched_at DESC, response_id DESC) = 1
