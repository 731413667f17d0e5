SELECT * FROM {{latest_user_versions}}
