-- Every feature of every readable alerts answer.
WITH features AS (
    SELECT response_id, state_code, fetched_at, unnest(json_extract(body, '$.features[*]')) -> 'properties' AS p,
           generate_subscripts(json_extract(body, '$.features[*]'), 1)::INT AS position
    FROM alert_bodies
)
SELECT response_id, state_code, position,
       if(json_exists(p, '$.event'), p ->> 'event', 'Unknown') AS event,
       if(json_exists(p, '$.areaDesc'), p ->> 'areaDesc', 'Unknown') AS area,
       if(json_exists(p, '$.severity'), p ->> 'severity', 'Unknown') AS severity,
       if(json_exists(p, '$.description'), p ->> 'description', 'No description available') AS description,
       if(json_exists(p, '$.instruction'), p ->> 'instruction', 'No specific instructions provided') AS instruction,
       fetched_at, if(json_type(p, '$.id') = 'VARCHAR', p ->> 'id', NULL) AS alert_id,
       list_transform([p ->> 'onset', p ->> 'expires'], lambda text:
           if(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = text, try_cast(text AS TIMESTAMP), NULL))
           AS times
FROM features
