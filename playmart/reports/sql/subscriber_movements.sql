WITH movements AS (
    SELECT valid_from::DATE AS day, level, if(period_no = 1, 'first_seen', 'moved_in') AS movement
    FROM {{user_level_history}}
    UNION ALL
    SELECT valid_to::DATE, level, 'moved_out' FROM {{user_level_history}} WHERE NOT is_current
)
SELECT day, level,
       count(*) FILTER (movement = 'first_seen') AS first_seen,
       count(*) FILTER (movement = 'moved_in') AS moved_in,
       count(*) FILTER (movement = 'moved_out') AS moved_out,
       (SELECT count(*) FROM {{user_level_history}} period
        WHERE period.level = movements.level
          AND valid_from::DATE <= day AND (is_current OR valid_to::DATE > day)) AS users
FROM movements
GROUP BY day, level
