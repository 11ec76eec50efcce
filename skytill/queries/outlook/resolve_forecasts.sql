-- Each point answer with the latest forecast answer at its address.
WITH points AS (
    SELECT response_id, latitude, longitude,
           CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN body END AS answer,
           if(json_type(answer, '$.properties.forecast') = 'VARCHAR', answer ->> '$.properties.forecast', NULL)
               AS forecast_url
    FROM point_responses
), latest AS (
    SELECT *
    FROM forecast_bodies
    QUALIFY row_number() OVER (PARTITION BY forecast_url ORDER BY fetched_at DESC, forecast_response_id DESC) = 1
)
SELECT response_id, latitude, longitude, forecast_url, forecast_response_id,
       CASE WHEN coalesce(len(json_keys(answer)), 0) = 0 THEN 'point_failed'
            WHEN periods IS NULL THEN 'forecast_failed'
            ELSE 'ok' END AS outcome
FROM points
LEFT JOIN latest USING (forecast_url)
