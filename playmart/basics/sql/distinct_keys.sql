SELECT DISTINCT user_id FROM stored_users
