SELECT source, file_path, line_no, reason, column_name, raw_text
FROM {{checked_records}}
WHERE reason <> 'blank'
