-- The first five periods of every resolved point.
SELECT response_id, position, p ->> 'name' AS name, p ->> 'temperature' AS temperature,
       p ->> 'temperatureUnit' AS temperature_unit, p ->> 'windSpeed' AS wind_speed,
       p ->> 'windDirection' AS wind_direction, p ->> 'detailedForecast' AS detailed_forecast
FROM resolve_forecasts
JOIN forecast_listings USING (forecast_response_id)
WHERE position <= 5
