-- Each alert's sightings and latest state.
SELECT state_code, alert_id, min(fetched_at) OVER alert AS first_seen, max(fetched_at) OVER alert AS last_seen,
       count(DISTINCT response_id) OVER alert AS responses, event, severity, times[1] AS onset, times[2] AS expires
FROM alert_listings
WHERE alert_id IS NOT NULL
WINDOW alert AS (PARTITION BY state_code, alert_id)
QUALIFY row_number() OVER (alert ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
