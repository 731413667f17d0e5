WITH merged AS (
    SELECT * FROM {{latest_user_versions}}
    UNION ALL
    SELECT * FROM stored_users ANTI JOIN {{trimmed_plays}} USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY level DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 gender DESC NULLS LAST
    ) = 1
),
before AS (SELECT user_id, list(s) AS versions FROM stored_users s GROUP BY user_id)
SELECT merged.*,
       CASE WHEN versions IS NULL THEN 'inserted'
            WHEN versions IS NOT DISTINCT FROM [merged] THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM merged LEFT JOIN before USING (user_id)
