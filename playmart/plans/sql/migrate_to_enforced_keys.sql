WITH fact AS (
    SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id)
    FROM stored_songplays
    WHERE start_time IS NOT NULL
    GROUP BY ALL
),
users AS (SELECT user_id, max(level) AS user_level FROM stored_users GROUP BY 1),
songs AS (
    SELECT song_id, first(title ORDER BY year DESC NULLS LAST, title NULLS LAST) AS title
    FROM stored_songs
    GROUP BY 1
),
artists AS (SELECT artist_id, min(name) AS artist_name FROM stored_artists GROUP BY 1)
SELECT fact.*, user_level, title, artist_name, dayofweek(start_time)::INTEGER AS weekday
FROM fact JOIN users USING (user_id) JOIN songs USING (song_id) JOIN artists USING (artist_id)
