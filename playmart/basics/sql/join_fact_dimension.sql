SELECT * FROM (SELECT user_id, songplay_id FROM stored_songplays) JOIN stored_users USING (user_id)
