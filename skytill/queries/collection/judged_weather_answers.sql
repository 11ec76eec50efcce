-- The answers for listed cities, with their four arrays and whether they are usable.
WITH answers AS (
    SELECT r.*, l.region,
           json_extract(CASE WHEN json_valid(body) THEN body END,
                        ['$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
                         '$.daily.rain_sum', '$.daily.precipitation_hours']) AS arrays
    FROM weather_responses r
    JOIN locations l USING (city)
)
SELECT *, coalesce(http_status = 200 AND 4 = len(list_filter(arrays, lambda a:
              json_array_length(a) > 0
              AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], json_type(a, '$[*]')))), false) AS is_usable
FROM answers
