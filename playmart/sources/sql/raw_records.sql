-- Every raw log line and catalog file. doc is its text if that is exactly one JSON object.
SELECT *,
       CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{')
            THEN raw_text
       END AS doc
FROM (SELECT 'events' AS source, file_path, line_no, line AS raw_text FROM event_lines
      UNION ALL
      SELECT 'songs', file_path, 1, body FROM song_files)
