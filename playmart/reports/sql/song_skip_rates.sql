WITH plays AS (
    SELECT DISTINCT user_id, session_id, ts, rtrim(artist, ' ') AS artist, rtrim(song, ' ') AS song
    FROM {{session_events}}
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
),
followed_plays AS (
    SELECT *, min(ts) OVER (
                  PARTITION BY user_id, session_id ORDER BY ts
                  GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
              ) AS next_ts
    FROM plays
)
SELECT artist, song, count(*) AS plays, count(next_ts) AS followed,
       count(*) FILTER (next_ts < ts + INTERVAL 30 SECONDS) AS skipped,
       skipped / nullif(followed, 0) AS skip_rate
FROM followed_plays
GROUP BY artist, song
