SELECT *, rtrim(artist_name, ' ') AS artist, rtrim(title, ' ') AS song FROM staging_songs
