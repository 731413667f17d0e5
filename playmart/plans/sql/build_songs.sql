SELECT *
FROM {{song_candidates}} ANTI JOIN stored_songs USING (song_id)
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
