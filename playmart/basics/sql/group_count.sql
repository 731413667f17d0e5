SELECT song_id, count(start_time) AS dated_plays FROM stored_songplays GROUP BY song_id
