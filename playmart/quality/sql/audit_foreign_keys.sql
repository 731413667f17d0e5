SELECT songplay_id, 'start_time' AS column_name,
       strftime(start_time, '%Y-%m-%d %H:%M:%S.%f') AS missing_value
FROM stored_songplays ANTI JOIN stored_time USING (start_time)
WHERE start_time IS NOT NULL
UNION ALL
SELECT songplay_id, 'user_id', user_id::VARCHAR
FROM stored_songplays ANTI JOIN stored_users USING (user_id)
UNION ALL
SELECT songplay_id, 'song_id', song_id
FROM stored_songplays ANTI JOIN stored_songs USING (song_id)
UNION ALL
SELECT songplay_id, 'artist_id', artist_id
FROM stored_songplays ANTI JOIN stored_artists USING (artist_id)
