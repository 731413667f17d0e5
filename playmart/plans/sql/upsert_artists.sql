WITH merged AS (
    SELECT * EXCLUDE (is_stored)
    FROM (SELECT * EXCLUDE (support, versions), false AS is_stored FROM {{one_row_per_artist}}
          UNION ALL
          SELECT *, true FROM stored_artists)
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY is_stored, name NULLS LAST, location NULLS LAST, latitude NULLS LAST,
                 longitude NULLS LAST
    ) = 1
),
before AS (SELECT artist_id, list(a) AS versions FROM stored_artists a GROUP BY artist_id)
SELECT merged.*,
       CASE WHEN versions IS NULL THEN 'inserted'
            WHEN versions IS NOT DISTINCT FROM [merged] THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM merged LEFT JOIN before USING (artist_id)
