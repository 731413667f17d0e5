WITH requests AS (
    SELECT user_id, session_id, item_session, max(ts) AS last_seen,
           lead(item_session) OVER in_order AS next_item, lead(min(ts)) OVER in_order AS next_seen
    FROM staging_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_session IS NOT NULL
    GROUP BY user_id, session_id, item_session
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY item_session)
)
SELECT user_id, session_id, item_session + 1 AS first_missing, next_item - 1 AS last_missing,
       last_seen, next_seen
FROM requests
WHERE next_item - 1 > item_session
