-- The columns of both staging tables, with their types and the JSON paths that fill them.
SELECT 'events' AS source, ordinal_position AS column_no, column_name, data_type, json_path
FROM information_schema.columns JOIN event_paths ON path_no = ordinal_position
WHERE table_name = 'staging_events'
UNION ALL
SELECT 'songs', ordinal_position, column_name, data_type, '$[''' || column_name || ''']'
FROM information_schema.columns
WHERE table_name = 'staging_songs'
