WITH moves AS (
    SELECT min(song_id) AS song_id,
           lead(min(song_id)) OVER (
               PARTITION BY user_id, session_id ORDER BY start_time
           ) AS next_song_id
    FROM stored_songplays
    WHERE start_time IS NOT NULL
    GROUP BY user_id, session_id, start_time
)
SELECT song_id,
       row_number() OVER (
           PARTITION BY song_id ORDER BY count(*) DESC, next_song_id
       )::INTEGER AS next_rank,
       next_song_id, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS share
FROM moves
WHERE next_song_id <> song_id
GROUP BY song_id, next_song_id
QUALIFY next_rank <= 3
