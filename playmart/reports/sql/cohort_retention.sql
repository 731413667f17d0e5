WITH listeners AS (
    SELECT user_id, date_trunc('week', min(start_time))::DATE AS cohort_week,
           list(DISTINCT date_trunc('week', start_time)::DATE) AS weeks
    FROM stored_songplays
    WHERE start_time IS NOT NULL
    GROUP BY user_id
),
followed AS (
    SELECT *, unnest(range(
                  ((SELECT max(start_time)::DATE FROM stored_songplays) - cohort_week) // 7 + 1
              ))::INTEGER AS week_no
    FROM listeners
)
SELECT cohort_week, week_no, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_no)) AS active,
       active / cohort_size AS retention
FROM followed
GROUP BY cohort_week, week_no
