SELECT artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       max(ts) AS last_played,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'incomplete'
            WHEN artist IN (SELECT artist FROM {{trimmed_catalog}}) THEN 'unknown_title'
            ELSE 'unknown_artist'
       END AS reason
FROM {{trimmed_plays}} ANTI JOIN {{trimmed_catalog}} USING (artist, song)
GROUP BY artist, song
