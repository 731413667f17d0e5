SELECT source, member.key AS json_key,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files, min(file_path) AS first_file,
       count(column_name) > 0 AS mapped
FROM {{raw_records}} r
CROSS JOIN json_each(doc) member
LEFT JOIN (SELECT source AS fed_by, column_name, json_path FROM {{staging_columns}})
       ON fed_by = source AND json_path[4:-3] = member.key
GROUP BY ALL
