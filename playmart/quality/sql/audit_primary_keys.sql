WITH keyed (table_name, key_value, version) AS (
    SELECT 'songplays', songplay_id::VARCHAR, dense_rank() OVER (ORDER BY t) FROM stored_songplays t
    UNION ALL SELECT 'users', user_id::VARCHAR, dense_rank() OVER (ORDER BY t) FROM stored_users t
    UNION ALL SELECT 'songs', song_id, dense_rank() OVER (ORDER BY t) FROM stored_songs t
    UNION ALL SELECT 'artists', artist_id, dense_rank() OVER (ORDER BY t) FROM stored_artists t
    UNION ALL
    SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), dense_rank() OVER (ORDER BY t)
    FROM stored_time t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS versions
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1
