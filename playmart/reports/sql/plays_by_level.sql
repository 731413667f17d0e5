SELECT count(*) AS plays, u.level
FROM stored_songplays JOIN stored_users u USING (user_id)
GROUP BY u.level
