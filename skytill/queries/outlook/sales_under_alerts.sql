-- Sales under each kind of alert against the same stores' alert-free days.
WITH state_days AS (
    SELECT d.*, l.state_code FROM store_days_in_cents d JOIN locations l ON l.city = d.location
), exposures AS (
    SELECT DISTINCT store_id, date, cents, event
    FROM state_days
    JOIN alert_history USING (state_code)
    WHERE event IS NOT NULL AND onset < expires AND onset < date + 1 AND date < expires
), baselines AS (
    SELECT store_id, sum(cents) / (100 * count(*)) AS baseline
    FROM state_days
    ANTI JOIN exposures USING (store_id, date)
    GROUP BY store_id
)
SELECT event, count(*) AS store_days, sum(cents) / (100 * count(*)) AS average_sales, favg(baseline) AS baseline_sales,
       (average_sales - baseline_sales) / nullif(baseline_sales, 0) * 100 AS change_pct
FROM exposures
JOIN baselines USING (store_id)
GROUP BY event
