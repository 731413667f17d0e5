WITH attested AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           count(DISTINCT song_id) AS support
    FROM staging_songs
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY artist_id) AS versions
FROM attested
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY support DESC, name NULLS LAST, location NULLS LAST, latitude NULLS LAST,
             longitude NULLS LAST
) = 1
