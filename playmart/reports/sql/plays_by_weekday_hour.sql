SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM stored_songplays LEFT JOIN (SELECT DISTINCT * FROM stored_time) USING (start_time)
GROUP BY weekday, hour, level
