WITH keys (table_name, is_new, key) AS (
    SELECT 'songplays', false, songplay_id::VARCHAR FROM stored_songplays
    UNION ALL SELECT 'songplays', true, 'new ' || row_number() OVER () FROM {{build_songplays}}
    UNION ALL SELECT 'users', false, user_id::VARCHAR FROM stored_users
    UNION ALL SELECT 'users', true, user_id::VARCHAR FROM {{build_users}}
    UNION ALL SELECT 'songs', false, song_id FROM stored_songs
    UNION ALL SELECT 'songs', true, song_id FROM {{build_songs}}
    UNION ALL SELECT 'artists', false, artist_id FROM stored_artists
    UNION ALL SELECT 'artists', true, artist_id FROM {{build_artists}}
    UNION ALL SELECT 'time', false, start_time::VARCHAR FROM stored_time
    UNION ALL SELECT 'time', true, start_time::VARCHAR FROM {{build_time}}
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(key) AS rows_after,
       count(DISTINCT key) AS keys_after
FROM {{star_sizes}} LEFT JOIN keys USING (table_name)
GROUP BY table_name
