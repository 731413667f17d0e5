SELECT DISTINCT ts AS start_time, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day,
       week(ts)::INTEGER AS week, month(ts)::INTEGER AS month, year(ts)::INTEGER AS year,
       dayofweek(ts)::VARCHAR AS weekday
FROM staging_events
WHERE ts IS NOT NULL
