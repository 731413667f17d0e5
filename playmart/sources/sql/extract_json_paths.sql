SELECT file_path, line_no,
       json_extract_string(doc, '$.userId') AS user_ref,
       json_extract_string(doc, '$.client.app.version') AS app_version,
       json_extract_string(doc, '$.client.offline') AS offline,
       json_extract_string(doc, '$.experiments[0]') AS first_experiment,
       json_extract_string(doc, '$.experiments[2]') AS third_experiment
FROM {{raw_records}}
WHERE source = 'events' AND doc IS NOT NULL
