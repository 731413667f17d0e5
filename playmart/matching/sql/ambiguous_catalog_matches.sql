WITH titles AS (
    SELECT artist AS artist_name, song AS title, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists, min(song_id) AS first_song_id
    FROM {{trimmed_catalog}}
    WHERE artist IS NOT NULL AND song IS NOT NULL AND song_id IS NOT NULL
    GROUP BY artist, song
)
SELECT titles.*, count(page) AS plays, count(page) * (songs - 1) AS surplus_rows
FROM titles LEFT JOIN {{trimmed_plays}} ON artist = artist_name AND song = title
WHERE songs > 1
GROUP BY artist_name, title, songs, artists, first_song_id
