-- Readings that are impossible, or over 15 degrees from the median of the cities within 100 km.
WITH placed AS (
    SELECT date, city, temperature_max, radians(latitude) AS north, radians(longitude) AS east
    FROM load_daily_weather JOIN locations USING (city)
    WHERE temperature_max IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), failed AS (
    SELECT a.date, a.city, 'unlike_neighbours' AS check_name, a.temperature_max AS reading,
           median(b.temperature_max) AS neighbour_median
    FROM placed a JOIN placed b ON a.date = b.date AND a.city <> b.city
    WHERE 2 * 6371 * asin(sqrt(least(1, abs(
        sin((b.north - a.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2)))) <= 100
    GROUP BY ALL
    HAVING count(*) >= 3 AND round(abs(reading - neighbour_median), 6) > 15
    UNION ALL
    SELECT date, city, 'max_below_min', temperature_max, NULL FROM load_daily_weather
    WHERE temperature_max < temperature_min
    UNION ALL
    SELECT date, city, 'negative_rain', rain_sum, NULL FROM load_daily_weather WHERE rain_sum < 0
    UNION ALL
    SELECT date, city, 'bad_hours', precipitation_hours, NULL FROM load_daily_weather
    WHERE precipitation_hours NOT BETWEEN 0 AND 24
)
SELECT failed.*, coalesce(cents, 0) / 100 AS total_sales
FROM failed
LEFT JOIN (SELECT date, location AS city, sum(cents) AS cents FROM fact_in_cents GROUP BY ALL) USING (date, city)
