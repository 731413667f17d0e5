-- Without the generated version_id.
SELECT * FROM {{song_candidates}}
