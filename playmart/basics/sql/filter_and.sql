SELECT * EXCLUDE (log_date) FROM staging_events WHERE page = 'NextSong' AND level = 'paid'
