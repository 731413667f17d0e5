WITH users AS (
    SELECT *, true AS is_stored FROM stored_users UNION ALL SELECT *, false FROM {{user_candidates}}
),
songs AS (
    SELECT *, true AS is_stored FROM stored_songs UNION ALL SELECT *, false FROM {{song_candidates}}
),
artists AS (
    SELECT *, true AS is_stored FROM stored_artists
    UNION ALL
    SELECT *, false FROM {{artist_candidates}}
),
cells (table_name, key_value, is_stored, column_name, value) AS (
    SELECT 'users', user_id::VARCHAR, is_stored,
           unnest(['first_name', 'last_name', 'gender', 'level']),
           unnest([first_name, last_name, gender, level])
    FROM users
    UNION ALL
    SELECT 'songs', song_id, is_stored, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR,
                   replace(replace(duration::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN')])
    FROM songs
    UNION ALL
    SELECT 'artists', artist_id, is_stored, unnest(['name', 'location', 'latitude', 'longitude']),
           unnest([name, location, latitude::VARCHAR, longitude::VARCHAR])
    FROM artists
),
stored AS (SELECT * EXCLUDE (is_stored) FROM cells WHERE is_stored),
unseen AS (SELECT * EXCLUDE (is_stored) FROM cells WHERE value IS NOT NULL EXCEPT FROM stored)
SELECT table_name, key_value, column_name, min(stored.value) AS stored_value,
       min(unseen.value) AS new_value, count(DISTINCT unseen.value) AS new_values
FROM stored JOIN unseen USING (table_name, key_value, column_name)
GROUP BY ALL
