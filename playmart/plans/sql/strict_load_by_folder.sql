SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       count(DISTINCT file_path) AS files,
       count(*) FILTER (reason IS DISTINCT FROM 'blank') AS records,
       count(*) FILTER (reason <> 'blank') AS bad_records,
       min(file_path) FILTER (reason <> 'blank') AS first_bad_file,
       first(line_no ORDER BY file_path, line_no) FILTER (reason <> 'blank') AS first_bad_line,
       if(bad_records = 0, 'loaded', 'failed') AS status,
       if(bad_records = 0, records, 0) AS rows_loaded
FROM {{checked_records}}
WHERE source = 'events'
GROUP BY folder
