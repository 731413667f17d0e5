-- Every raw record with its values by column, and the reason if it cannot be loaded.
WITH texts AS (
    SELECT *, json_extract_string(doc, '$.' || json_path[4:-3]) AS text
    FROM {{raw_records}} JOIN {{staging_columns}} USING (source)
),
numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text
           END AS number,
           TRY_CAST(number AS DOUBLE) AS fraction,
           TRY_CAST(round(TRY_CAST(number AS DECIMAL(38, 18))) AS BIGINT) AS whole
    FROM texts
),
cells AS (
    SELECT *,
           text <> '' AND NOT coalesce(CASE data_type
               WHEN 'VARCHAR' THEN true
               WHEN 'DOUBLE' THEN isfinite(fraction)
               WHEN 'INTEGER' THEN whole BETWEEN -2147483648 AND 2147483647
               WHEN 'BIGINT' THEN whole BETWEEN -999999999999999999 AND 999999999999999999
               ELSE whole BETWEEN -62135596800000 AND 253402300799999
           END, false) AS is_bad
    FROM numbers
)
SELECT source, file_path, line_no, raw_text,
       list(text ORDER BY column_no) AS texts,
       list(whole ORDER BY column_no) AS wholes,
       list(fraction ORDER BY column_no) AS fractions,
       arg_min(column_name, column_no) FILTER (is_bad) AS column_name,
       CASE WHEN NOT regexp_matches(raw_text, '\S') THEN 'blank'
            WHEN count(doc) = 0 THEN 'malformed'
            WHEN bool_or(is_bad) THEN 'bad_value'
       END AS reason
FROM cells
GROUP BY source, file_path, line_no, raw_text
