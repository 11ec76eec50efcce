-- Mean sales of temperature-sensitive product names per band, if together they met two bands or more.
SELECT product_name, band, sum(cents) AS total, count(*) AS days, total / (100 * days) AS mean
FROM product_days_in_cents
WHERE temperature_sensitivity = 'High' AND product_name IS NOT NULL AND band IS NOT NULL
GROUP BY product_name, band
QUALIFY count(DISTINCT band) OVER () >= 2
