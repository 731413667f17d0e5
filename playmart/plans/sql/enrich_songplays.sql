SELECT songplay_id, start_time, user_id, f.level, song_id, f.artist_id, first_name, last_name,
       gender, title, s.year AS release_year, duration, name AS artist_name,
       a.location AS artist_location, hour, week, weekday
FROM stored_songplays f
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM stored_users
           ORDER BY first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST) USING (user_id)
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM stored_songs
           ORDER BY title NULLS LAST, year NULLS LAST, duration NULLS LAST) s USING (song_id)
LEFT JOIN (SELECT DISTINCT ON (artist_id) * FROM stored_artists
           ORDER BY name NULLS LAST, location NULLS LAST) a ON a.artist_id = f.artist_id
LEFT JOIN (SELECT DISTINCT * FROM stored_time) USING (start_time)
