WITH days AS (
    SELECT DISTINCT user_id, start_time::DATE AS day,
           min(start_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM stored_songplays
    WHERE start_time IS NOT NULL
)
SELECT activity_date,
       count(*) FILTER (day = activity_date) AS daily,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS last_7_days,
       count(DISTINCT user_id) AS last_28_days,
       count(*) FILTER (first_day = activity_date) AS new_listeners,
       daily / last_28_days AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM days)
JOIN days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
