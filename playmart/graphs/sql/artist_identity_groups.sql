WITH RECURSIVE names AS (
    SELECT artist_id, nullif(rtrim(artist_name, ' '), '') AS name
    FROM staging_songs
    WHERE artist_id IS NOT NULL
    UNION
    SELECT artist_id, nullif(rtrim(name, ' '), '') FROM stored_artists
),
reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reach.artist_id, there.artist_id
    FROM reach JOIN names here ON here.artist_id = reached JOIN names there USING (name)
)
SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY artist_id
