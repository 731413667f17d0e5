WITH plays AS (SELECT * FROM {{trimmed_plays}} WHERE log_date IS NOT NULL AND user_id IS NOT NULL),
new_songplays AS (
    SELECT min(log_date) AS log_date
    FROM plays JOIN {{trimmed_catalog}} USING (artist, song)
    WHERE session_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ts, user_id, level, song_id, artist_id, session_id, location, user_agent
),
new_users AS (
    SELECT DISTINCT log_date, user_id, first_name, last_name, gender, level
    FROM plays
    QUALIFY log_date = min(log_date) OVER (PARTITION BY user_id)
),
new_times AS (SELECT min(log_date) AS log_date FROM staging_events WHERE ts IS NOT NULL GROUP BY ts)
SELECT log_date, count(*) AS events,
       (SELECT count(*) FROM new_songplays n WHERE n.log_date = e.log_date) AS songplays_added,
       (SELECT count(*) FROM new_users n WHERE n.log_date = e.log_date) AS users_added,
       (SELECT count(*) FROM new_times n WHERE n.log_date = e.log_date) AS times_added
FROM staging_events e
WHERE log_date IS NOT NULL
GROUP BY log_date
