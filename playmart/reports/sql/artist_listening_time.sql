WITH plays AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, f.artist_id,
           max(duration) AS duration
    FROM stored_songplays f JOIN stored_songs USING (song_id)
    WHERE start_time IS NOT NULL AND duration > 0 AND isfinite(duration)
    GROUP BY user_id, session_id, start_time, song_id, f.artist_id
),
shares AS (
    SELECT *, duration / sum(duration) OVER (PARTITION BY month_start) AS pooled,
           duration / sum(duration) OVER (PARTITION BY month_start, user_id)
                    / count(DISTINCT user_id) OVER (PARTITION BY month_start) AS personal
    FROM plays
)
SELECT month_start, artist_id, count(*) AS plays, sum(duration) AS seconds,
       sum(pooled) AS pooled_share, sum(personal) AS listener_share
FROM shares
GROUP BY ALL
