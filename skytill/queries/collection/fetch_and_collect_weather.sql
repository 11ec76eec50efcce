-- How each request ends when the landed answers are replayed, four attempts at most.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_date, city ORDER BY fetched_at, response_id) AS attempt
    FROM judged_weather_answers
), last_attempts AS (
    SELECT *, CASE WHEN is_usable THEN arrays END AS measures
    FROM attempts
    WHERE attempt <= 4 AND (is_usable OR http_status <> 200 OR attempt = 4)
    QUALIFY row_number() OVER (PARTITION BY request_date, city ORDER BY attempt) = 1
), requests AS (
    SELECT city, region, unnest((SELECT list(DISTINCT request_date) FROM weather_responses)) AS request_date
    FROM locations
)
SELECT request_date AS date, city, r.region,
       CASE WHEN is_usable THEN 'collected' WHEN http_status <> 200 THEN 'http_error' ELSE 'gave_up' END AS outcome,
       coalesce(attempt, 4)::INTEGER AS attempts, http_status,
       (measures[1] ->> 0)::DOUBLE AS temperature_max, (measures[2] ->> 0)::DOUBLE AS temperature_min,
       (measures[3] ->> 0)::DOUBLE AS rain_sum, (measures[4] ->> 0)::DOUBLE AS precipitation_hours
FROM requests r
LEFT JOIN last_attempts USING (request_date, city)
