WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT text_no, place,
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT text_no, count(DISTINCT place - back) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY text_no, five) > 1), range(5) r(back)
    GROUP BY text_no
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(t.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(t.text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 10 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
            CASE WHEN 100 * n_symbols > 30 * n_words THEN 'symbol_heavy' END,
            CASE WHEN 100 * n_dup_lines > 50 * len(lines) THEN 'repeated_lines' END
        ) AS failed_rules
    FROM (SELECT doc_id, source, text FROM documents) d
    JOIN texts t ON coalesce(d.text, '') = t.text LEFT JOIN repeats USING (text_no)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failed_rules <> '') AS k,
        sum(k) OVER () / sum(n) OVER () AS mean
    FROM measured
    WHERE source IS NOT NULL
    GROUP BY source
), prior AS (
    SELECT sum(n * (k / n - mean) ^ 2) - mean * (1 - mean) * (count(*) - 1) AS excess,
        mean * (1 - mean) * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS most,
        if(excess > 0 AND most > 0, least(greatest(most / excess - 1, 4), 1000), 1000) AS weight
    FROM hosts
    GROUP BY mean
), verdicts AS (
    SELECT source, (k + mean * weight) / (n + weight) AS rate, least(rate, k / n) > 0.6 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules,
    rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
