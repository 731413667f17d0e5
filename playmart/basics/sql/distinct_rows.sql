SELECT * FROM {{user_candidates}}
