WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staging_events) ON COLUMNS(*)
          INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'staging_songs', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staging_songs) ON COLUMNS(*)
          INTO NAME column_name VALUE cell)
),
sizes AS (
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
    UNION ALL
    SELECT 'staging_songs', count(*) FROM staging_songs
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS nulls,
       count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_values,
       if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_strings,
       if(data_type = 'VARCHAR', max(strlen(cell)), NULL) AS max_bytes,
       if(data_type = 'VARCHAR',
          count(*) FILTER (strlen(cell) > if(column_name = 'gender', 1, 256)), NULL) AS over_limit
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, data_type
