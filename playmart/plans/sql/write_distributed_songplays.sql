SELECT s.*, count(songplay_id) AS plays, count(DISTINCT user_id) AS listeners,
       max(start_time) AS last_played
FROM stored_songs s LEFT JOIN stored_songplays USING (song_id)
GROUP BY ALL
