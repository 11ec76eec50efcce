-- The outcomes of each day's weather requests.
SELECT request_date, count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT is_usable) AS bad_bodies,
       count(*) FILTER (is_usable) AS usable,
       count(DISTINCT city) FILTER (is_usable) AS cities_collected,
       (SELECT count(*) FROM locations) - count(DISTINCT city) FILTER (is_usable) AS cities_missing
FROM judged_weather_answers
GROUP BY request_date
