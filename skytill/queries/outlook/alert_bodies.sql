-- Alerts answers with their body if it is successful, valid JSON.
SELECT response_id, state_code, fetched_at,
       CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN body END AS body
FROM alert_responses
