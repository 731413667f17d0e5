SELECT * FROM {{user_candidates}} ANTI JOIN stored_users USING (user_id) WHERE user_id IS NOT NULL
