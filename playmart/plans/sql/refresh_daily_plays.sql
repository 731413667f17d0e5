WITH plays AS (
    SELECT * EXCLUDE (log_date), min(log_date) AS first_delivery
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND log_date IS NOT NULL
    GROUP BY ALL
)
SELECT ts::DATE AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (first_delivery < (SELECT max(log_date) FROM staging_events)) AS plays_before
FROM plays
GROUP BY play_date, level
