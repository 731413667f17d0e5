WITH counted AS (
    SELECT ts::DATE AS play_date,
           (SELECT count(*) FROM {{trimmed_catalog}} c WHERE c.artist = p.artist AND c.song = p.song
           ) AS matches
    FROM {{trimmed_plays}} p
),
days AS (
    SELECT play_date, count(*) AS plays, count(*) FILTER (matches = 0) AS unmatched,
           sum(greatest(matches - 1, 0))::BIGINT AS extra_matches,
           sum(matches)::BIGINT AS all_matches,
           (SELECT count(*) FROM {{songplay_candidates}}
            WHERE start_time::DATE IS NOT DISTINCT FROM play_date) AS candidates,
           (SELECT count(*) FROM {{build_songplays}}
            WHERE start_time::DATE IS NOT DISTINCT FROM play_date) AS fact_rows
    FROM counted
    GROUP BY play_date
)
SELECT play_date, plays, unmatched, extra_matches, all_matches - candidates AS merged,
       candidates - fact_rows AS incomplete, fact_rows
FROM days
