-- The load can only be greatest at the start of an hour or of a play.
WITH plays AS (
    SELECT DISTINCT user_id, session_id, ts, ts + to_seconds(length) AS until
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400
),
loads AS (
    SELECT instant, count(*) AS running, count(*) FILTER (ts = instant) AS starts
    FROM (SELECT ts AS instant FROM plays UNION SELECT date_trunc('hour', ts) FROM plays)
    JOIN plays ON ts <= instant AND instant < until
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, sum(starts)::BIGINT AS started,
       max(running) AS peak, first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads
GROUP BY hour_start
