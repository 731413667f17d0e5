WITH sizes AS (
    SELECT log_date, count(*) AS n FROM staging_events WHERE log_date IS NOT NULL GROUP BY log_date
),
days AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS day
    FROM sizes
),
compared AS (
    SELECT day AS log_date, coalesce(max(n) FILTER (log_date = day), 0) AS delivered,
           median(n) FILTER (log_date < day) AS usual
    FROM days JOIN sizes ON log_date BETWEEN day - 7 AND day
    GROUP BY day
)
SELECT *,
       CASE WHEN delivered = 0 THEN 'missing'
            WHEN usual IS NULL THEN 'no_history'
            WHEN delivered < usual / 2 THEN 'low'
            WHEN delivered > usual * 2 THEN 'high'
            ELSE 'normal'
       END AS status
FROM compared
