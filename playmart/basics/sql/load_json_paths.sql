SELECT * EXCLUDE (file_path) FROM {{accepted_events}}
