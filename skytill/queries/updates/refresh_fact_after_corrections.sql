-- The fact table rebuilt in full with the corrected weather.
SELECT f.* EXCLUDE (temperature_max, temperature_min, rain_sum, precipitation_hours, is_rainy),
       w.temperature_max, w.temperature_min, w.rain_sum, w.precipitation_hours,
       CASE WHEN w.city IS NOT NULL THEN coalesce(w.rain_sum > 0, false) END AS is_rainy
FROM build_sales_fact f
LEFT JOIN upsert_weather_corrections w ON w.date = f.date AND w.city = f.location
