SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM {{trimmed_plays}}
JOIN (SELECT DISTINCT artist, song, song_id, artist_id FROM {{trimmed_catalog}})
USING (artist, song)
