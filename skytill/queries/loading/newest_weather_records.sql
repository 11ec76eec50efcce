-- The rows of each day's most recently written file.
SELECT *
FROM weather_records
QUALIFY written_at = max(written_at) OVER (PARTITION BY file_date)
