SELECT song_id, count(*) AS row_count, count(DISTINCT s) AS versions
FROM staging_songs s
GROUP BY song_id
HAVING count(*) > 1 OR song_id IS NULL
