SELECT * FROM stored_users
UNION ALL BY NAME
SELECT DISTINCT user_id, level FROM staging_events WHERE user_id IS NOT NULL
