-- One row per listed alert.
SELECT * EXCLUDE (fetched_at, alert_id, times)
FROM alert_listings
