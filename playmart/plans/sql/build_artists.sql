SELECT *
FROM {{artist_candidates}} ANTI JOIN stored_artists USING (artist_id)
WHERE artist_id IS NOT NULL
