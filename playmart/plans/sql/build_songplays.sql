-- Without the generated songplay_id.
SELECT *
FROM {{songplay_candidates}}
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
