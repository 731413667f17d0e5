-- The default question: what subscribers play at weekends.
SELECT artist_id,
       (SELECT min(name) FROM stored_artists a WHERE a.artist_id = f.artist_id) AS name,
       (SELECT count(DISTINCT song_id)
        FROM (FROM stored_songs UNION ALL BY NAME FROM staging_songs) s
        WHERE s.artist_id = f.artist_id) AS songs,
       count(*) AS weekend_plays, count(DISTINCT user_id) AS subscribers
FROM stored_songplays f
WHERE start_time IN (SELECT start_time FROM stored_time WHERE weekday IN ('0', '6'))
  AND (user_id IN (SELECT user_id FROM stored_users WHERE level = 'paid')
       OR user_id IN (SELECT user_id FROM staging_events WHERE page = 'Subscribe'))
GROUP BY artist_id
ORDER BY weekend_plays DESC, artist_id
