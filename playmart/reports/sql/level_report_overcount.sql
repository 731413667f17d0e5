WITH pairs AS (
    SELECT songplay_id, u.level,
           u.level IS NOT DISTINCT FROM f.level
               AND row_number() OVER (PARTITION BY songplay_id, u.level) = 1 AS is_right
    FROM stored_songplays f JOIN stored_users u USING (user_id)
),
marks AS (
    SELECT level, true AS is_play,
           songplay_id NOT IN (SELECT songplay_id FROM pairs WHERE is_right) AS is_missed
    FROM stored_songplays
    UNION ALL BY NAME SELECT level, is_right FROM pairs
    UNION ALL BY NAME SELECT level FROM stored_users
)
SELECT level, count(is_play) AS at_play_time, count(is_right) AS reported,
       count(*) FILTER (is_missed) AS missed, count(*) FILTER (NOT is_right) AS surplus
FROM marks
GROUP BY level
