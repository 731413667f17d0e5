SELECT artist_id, songplay_id,
       (SELECT min(name) FROM stored_artists a WHERE a.artist_id = f.artist_id) AS name
FROM stored_songplays f
