SELECT file_path, line_no, json_extract_string(doc, '$.song') AS song
FROM {{raw_records}}
WHERE source = 'events' AND doc IS NOT NULL
