SELECT * FROM {{star_sizes}}
UNION ALL SELECT 'staging_events', 0
UNION ALL SELECT 'staging_songs', 0
