SELECT * FROM stored_songs ANTI JOIN stored_artists USING (artist_id)
