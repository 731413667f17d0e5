SELECT DISTINCT * EXCLUDE (log_date)
FROM staging_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
