SELECT user_id, count(*) AS plays
FROM stored_songplays
GROUP BY user_id
ORDER BY plays DESC, user_id
