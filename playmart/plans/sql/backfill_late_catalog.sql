-- Without the generated songplay_id.
SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location,
       user_agent
FROM (SELECT * FROM {{trimmed_plays}} ANTI JOIN {{trimmed_catalog}} USING (artist, song))
JOIN {{load_json_auto}} ON artist = rtrim(artist_name, ' ') AND song = rtrim(title, ' ')
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
