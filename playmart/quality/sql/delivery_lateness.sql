WITH new_events AS (
    SELECT * EXCLUDE (log_date), min(log_date) AS delivery, min(log_date - ts::DATE) AS delay
    FROM staging_events
    WHERE log_date IS NOT NULL
    GROUP BY ALL
),
deliveries AS (
    SELECT log_date, count(*) AS delivered FROM staging_events WHERE log_date IS NOT NULL GROUP BY 1
)
SELECT log_date, delivered, delivered - count(delivery) AS repeats,
       count(delivery) FILTER (delay IS NULL) AS undated, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay = 0) AS on_time, count(*) FILTER (delay BETWEEN 1 AND 3) AS late,
       count(*) FILTER (delay > 3) AS very_late, max(delay)::INTEGER AS max_delay
FROM deliveries LEFT JOIN new_events ON delivery = log_date
GROUP BY log_date, delivered
