SELECT replace(table_name, 'stored_', '') AS table_name, ordinal_position::INTEGER AS column_no,
       column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
       END AS data_type,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE regexp_matches(table_name, '^(staging|stored)_') AND column_name <> 'log_date'
