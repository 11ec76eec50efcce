-- Every period of every sound forecast answer, with its daytime temperature in °C.
WITH listed AS (
    SELECT * EXCLUDE (periods), unnest(periods) AS p, generate_subscripts(periods, 1)::INT AS position
    FROM forecast_bodies
)
SELECT *,
       CASE WHEN (p -> 'isDaytime')::VARCHAR = 'true'
                 AND json_type(p, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CASE p ->> 'temperatureUnit' WHEN 'C' THEN (p ->> 'temperature')::DOUBLE
                                              WHEN 'F' THEN ((p ->> 'temperature')::DOUBLE - 32) * 5 / 9 END
       END AS celsius
FROM listed
