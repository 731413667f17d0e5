WITH merged AS (
    SELECT * EXCLUDE (is_stored)
    FROM (SELECT *, false AS is_stored FROM {{song_candidates}}
          UNION ALL
          SELECT *, true FROM stored_songs)
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY is_stored, year DESC NULLS LAST, title NULLS LAST, artist_id, duration NULLS LAST
    ) = 1
),
before AS (SELECT song_id, list(s) AS versions FROM stored_songs s GROUP BY song_id)
SELECT merged.*,
       CASE WHEN versions IS NULL THEN 'inserted'
            WHEN versions IS NOT DISTINCT FROM [merged] THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM merged LEFT JOIN before USING (song_id)
