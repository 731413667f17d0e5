WITH tally AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id,
           count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM stored_songplays
    WHERE start_time IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY week_start ORDER BY listeners DESC, plays DESC, song_id
              ) AS chart_position
    FROM tally
)
SELECT r.week_start, r.chart_position, r.song_id,
       (SELECT min(title) FROM stored_songs s WHERE s.song_id = r.song_id) AS title,
       r.listeners, r.plays, p.chart_position AS previous_position
FROM ranked r LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start = r.week_start - 7
WHERE r.chart_position <= 100
