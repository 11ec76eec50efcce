-- Forecast answers with their periods, null unless the answer is sound.
WITH readable AS (
    SELECT * REPLACE (CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN body END AS body)
    FROM forecast_responses
)
SELECT response_id AS forecast_response_id, url AS forecast_url, fetched_at,
       CASE WHEN json_type(body, '$.properties.periods') = 'ARRAY'
            THEN json_extract(body, '$.properties.periods[*]') END AS periods
FROM readable
