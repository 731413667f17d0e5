SELECT file_path, line_no,
       TRY_CAST(wholes[7] AS DECIMAL(18, 0))::BIGINT AS length,
       TRY_CAST(wholes[18] AS DECIMAL(18, 0))::BIGINT AS user_id
FROM {{checked_records}}
WHERE source = 'events' AND (reason IS NULL OR reason = 'bad_value')
