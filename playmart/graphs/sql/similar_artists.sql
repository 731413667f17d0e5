WITH members AS (
    SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM stored_songplays
    GROUP BY user_id, session_id, artist_id
)
SELECT a.artist_id,
       row_number() OVER (
           PARTITION BY a.artist_id ORDER BY count(*) * count(*) / b.sessions DESC, b.artist_id
       )::INTEGER AS similar_rank,
       b.artist_id AS similar_artist_id, count(*) AS shared,
       count(*) / sqrt(a.sessions * b.sessions) AS similarity
FROM members a JOIN members b USING (user_id, session_id)
WHERE a.artist_id <> b.artist_id
GROUP BY a.artist_id, a.sessions, b.artist_id, b.sessions
HAVING count(*) >= 2
QUALIFY similar_rank <= 10
