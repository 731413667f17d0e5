SELECT songplay_id, user_id::INTEGER AS user_id, session_id::INTEGER AS session_id,
       dayofweek(start_time)::VARCHAR AS weekday
FROM stored_songplays
WHERE least(user_id, session_id) >= -2147483648 AND greatest(user_id, session_id) <= 2147483647
