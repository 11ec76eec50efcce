-- The digest of every point answer.
WITH blocks AS (
    SELECT response_id,
           string_agg(printf(E'\n%s:\nTemperature: %s°%s\nWind: %s %s\nForecast: %s\n',
                             coalesce(name, 'None'), coalesce(temperature, 'None'),
                             coalesce(temperature_unit, 'None'), coalesce(wind_speed, 'None'),
                             coalesce(wind_direction, 'None'), coalesce(detailed_forecast, 'None')),
                      E'\n---\n' ORDER BY position) AS text
    FROM forecast_periods
    GROUP BY response_id
)
SELECT response_id, latitude, longitude,
       CASE outcome WHEN 'point_failed' THEN 'Unable to fetch forecast data for this location.'
                    WHEN 'forecast_failed' THEN 'Unable to fetch detailed forecast.'
                    ELSE coalesce(text, '') END AS digest
FROM resolve_forecasts
LEFT JOIN blocks USING (response_id)
