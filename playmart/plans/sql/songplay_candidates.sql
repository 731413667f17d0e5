SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location,
       user_agent
FROM {{trimmed_plays}} JOIN {{trimmed_catalog}} USING (artist, song)
