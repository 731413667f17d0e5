SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) - 1 AS copies_removed
FROM stored_songplays
GROUP BY ALL
