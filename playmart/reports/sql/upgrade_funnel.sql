WITH views AS {{session_events}},
entries AS (
    SELECT user_id, session_id, min(ts) AS entry
    FROM views
    WHERE page = 'Plans' AND level = 'free'
    GROUP BY ALL
),
checkouts AS (
    SELECT *, (SELECT min(ts) FROM views v
               WHERE (v.user_id, v.session_id) = (e.user_id, e.session_id)
                 AND page = 'Checkout' AND ts >= entry) AS checkout
    FROM entries e
),
subscriptions AS (
    SELECT *, (SELECT min(ts) FROM views v
               WHERE (v.user_id, v.session_id) = (c.user_id, c.session_id)
                 AND page = 'Subscribe' AND ts >= checkout) AS subscription
    FROM checkouts c
)
SELECT date_trunc('week', entry)::DATE AS week_start, count(*) AS entered,
       count(checkout) AS checked_out, count(subscription) AS subscribed,
       median(epoch_us(subscription) - epoch_us(entry)) / 1e6 AS median_seconds
FROM subscriptions
GROUP BY week_start
