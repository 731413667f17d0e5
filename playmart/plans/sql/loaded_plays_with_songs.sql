-- Without the generated songplay_id.
SELECT start_time, user_id, session_id, song_id, title, year, duration, appended
FROM (
    SELECT start_time, user_id, session_id, song_id, false AS appended FROM stored_songplays
    UNION ALL
    SELECT start_time, user_id, session_id, song_id, true FROM {{build_songplays}}
) JOIN (SELECT * FROM stored_songs UNION ALL BY NAME SELECT * FROM {{build_songs}}) USING (song_id)
