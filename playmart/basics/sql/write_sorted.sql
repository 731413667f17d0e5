SELECT * FROM stored_artists
