SELECT * FROM stored_songplays
WHERE start_time::DATE > (SELECT max(start_time)::DATE - 7 FROM stored_songplays)
