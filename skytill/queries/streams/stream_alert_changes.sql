-- Differences between each snapshot of a state and the one before it.
WITH snapshots AS (
    SELECT response_id, state_code, fetched_at,
           lead(response_id) OVER (PARTITION BY state_code ORDER BY fetched_at, response_id) AS next_id
    FROM alert_bodies
    WHERE json_type(body, '$.features') = 'ARRAY'
), present AS (
    SELECT response_id, alert_id, last(severity ORDER BY position) AS severity_now, true AS listed_now
    FROM alert_listings
    WHERE alert_id IS NOT NULL
    GROUP BY response_id, alert_id
), previous AS (
    SELECT next_id AS response_id, alert_id, severity_now AS severity_before, true AS listed_before
    FROM present
    JOIN snapshots USING (response_id)
)
SELECT response_id, state_code, fetched_at, alert_id,
       CASE WHEN listed_before IS NULL THEN 'new' WHEN listed_now IS NULL THEN 'ended' ELSE 'changed' END
           AS change_type,
       if(listed_now, severity_now, severity_before) AS severity
FROM present
FULL JOIN previous USING (response_id, alert_id)
JOIN snapshots USING (response_id)
WHERE listed_before IS NULL OR listed_now IS NULL OR severity_now IS DISTINCT FROM severity_before
