SELECT wholes[1]::INTEGER AS num_songs, texts[2] AS artist_id, fractions[3] AS artist_latitude,
       fractions[4] AS artist_longitude, texts[5] AS artist_location, texts[6] AS artist_name,
       texts[7] AS song_id, texts[8] AS title, fractions[9] AS duration,
       wholes[10]::INTEGER AS year
FROM {{checked_records}}
WHERE source = 'songs' AND reason IS NULL
