SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location,
       user_agent
FROM (SELECT *, row_number() OVER () AS play_no FROM {{trimmed_plays}})
JOIN {{trimmed_catalog}} USING (artist, song)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no
    ORDER BY nullif(abs(length - duration), 'NaN'::DOUBLE) NULLS LAST, song_id, artist_id
) = 1
