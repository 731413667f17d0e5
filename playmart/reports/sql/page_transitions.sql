WITH moves AS (
    SELECT user_id, page AS from_page,
           lead(page) OVER (
               PARTITION BY user_id, session_id ORDER BY ts, item_session NULLS FIRST, page
           ) AS to_page
    FROM (SELECT DISTINCT user_id, session_id, ts, item_session, page FROM {{session_events}})
    WHERE page IS NOT NULL
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves
GROUP BY from_page, to_page
