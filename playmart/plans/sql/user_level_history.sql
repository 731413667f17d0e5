WITH levels AS (
    SELECT user_id, ts, level
    FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts ORDER BY item_session DESC NULLS LAST, level DESC
    ) = 1
),
changes AS (
    SELECT * FROM levels
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER in_order)::INTEGER AS period_no, level, ts AS valid_from,
       lead(ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)
