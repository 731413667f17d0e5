WITH totals AS (
    SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists, count(DISTINCT session_id) AS sessions,
           count(DISTINCT start_time::DATE) AS active_days
    FROM stored_songplays
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, artist_id AS top_artist_id, count(*) AS top_artist_plays
    FROM stored_songplays
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
),
days AS (
    SELECT DISTINCT user_id, start_time::DATE AS day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY start_time::DATE)::INTEGER AS run
    FROM stored_songplays
    WHERE start_time IS NOT NULL
),
streaks AS (
    SELECT user_id, count(*) AS streak, min(day) AS streak_start
    FROM days
    GROUP BY user_id, run
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, run) = 1
)
SELECT user_id, plays, songs, artists, sessions, top_artist_id, top_artist_plays, active_days,
       coalesce(streak, 0) AS longest_streak, streak_start
FROM totals JOIN favourites USING (user_id) LEFT JOIN streaks USING (user_id)
