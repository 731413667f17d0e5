WITH lines AS (
    SELECT DISTINCT source, text, line_no, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT source, text, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
        WHERE text <> ''
    )
), hosts AS (
    SELECT source, count(DISTINCT coalesce(text, '')) AS host_pages FROM documents GROUP BY source
), judged AS (
    SELECT l.*, count(DISTINCT text) OVER (PARTITION BY l.source, content) AS pages,
        content <> '' AND pages >= 3 AND 50 * pages > host_pages AS dropped
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
), cleaned AS (
    SELECT source, text, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS kept
    FROM judged
    GROUP BY source, text
)
SELECT doc_id, d.source, coalesce(c.n_lines, 0) AS n_lines,
    coalesce(c.n_dropped_lines, 0) AS n_dropped_lines, coalesce(c.kept, d.text) AS text
FROM documents d LEFT JOIN cleaned c ON d.source IS NOT DISTINCT FROM c.source AND d.text = c.text
