-- Each named region's sales in cents on the days with weather.
SELECT region, date, sum(cents) AS cents, bool_or(is_rainy) AS had_rain
FROM fact_in_cents
WHERE region IS NOT NULL
GROUP BY region, date
HAVING had_rain IS NOT NULL
