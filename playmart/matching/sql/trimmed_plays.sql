SELECT * REPLACE (rtrim(artist, ' ') AS artist, rtrim(song, ' ') AS song)
FROM staging_events
WHERE page = 'NextSong'
