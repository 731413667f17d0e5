-- Without the generated songplay_id.
SELECT * FROM {{build_songplays}}
EXCEPT
SELECT * EXCLUDE (songplay_id) FROM stored_songplays
