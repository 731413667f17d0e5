WITH events AS (
    SELECT ts, coalesce(log_date = max(log_date) OVER (), false) AS is_new,
           coalesce(max(log_date) OVER () - ts::DATE >= 28, false) AS is_expired
    FROM staging_events
)
SELECT ts::DATE AS event_date,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) FILTER (is_expired) AS rows_expired, count(*) FILTER (NOT is_expired) AS rows_after,
       min(ts) FILTER (NOT is_expired) AS first_ts, max(ts) FILTER (NOT is_expired) AS last_ts
FROM events
GROUP BY 1
