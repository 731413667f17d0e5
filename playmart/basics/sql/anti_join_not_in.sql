SELECT * FROM staging_songs WHERE song_id NOT IN (SELECT song_id FROM stored_songs)
