WITH plays AS (
    SELECT user_id, date_trunc('month', start_time)::DATE AS month_start, level,
           (SELECT min(gender) FROM stored_users u WHERE u.user_id = f.user_id) AS gender,
           (SELECT max(year) // 10 * 10 FROM stored_songs s
            WHERE s.song_id = f.song_id AND year > 0) AS decade
    FROM stored_songplays f
)
SELECT grouping(month_start, level, gender, decade)::INTEGER AS rolled_up,
       month_start, level, gender, decade, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays
GROUP BY CUBE (month_start, level, gender, decade)
HAVING count(*) > 0
