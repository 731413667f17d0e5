WITH candidates AS (
    SELECT 'songplays' AS target, user_id, song_id, artist_id, session_id
    FROM {{songplay_candidates}}
    UNION ALL BY NAME SELECT 'users' AS target, user_id FROM {{user_candidates}}
    UNION ALL BY NAME SELECT 'songs' AS target, song_id, artist_id FROM {{song_candidates}}
    UNION ALL BY NAME SELECT 'artists' AS target, artist_id FROM {{artist_candidates}}
    UNION ALL BY NAME SELECT DISTINCT 'time' AS target, ts AS start_time FROM staging_events
),
rules (table_name, column_name, rule) AS (
    VALUES ('songplays', 'user_id', 'not_null'), ('songplays', 'song_id', 'not_null'),
           ('songplays', 'artist_id', 'not_null'), ('songplays', 'session_id', 'not_null'),
           ('songplays', 'user_id', 'int32'), ('songplays', 'session_id', 'int32'),
           ('users', 'user_id', 'not_null'), ('users', 'user_id', 'int32'),
           ('songs', 'song_id', 'not_null'), ('songs', 'artist_id', 'not_null'),
           ('artists', 'artist_id', 'not_null'), ('time', 'start_time', 'not_null')
),
checks AS (
    SELECT rules.*, target, json_extract_string(to_json(candidates), column_name) AS cell
    FROM rules LEFT JOIN candidates ON target = table_name
),
counts AS (
    SELECT table_name, column_name, rule, count(target) AS candidates,
           count(target) FILTER (if(rule = 'not_null', cell IS NULL,
                                    cell IS NOT NULL AND TRY_CAST(cell AS INTEGER) IS NULL)
           ) AS bad_rows
    FROM checks
    GROUP BY ALL
)
SELECT *, max(bad_rows) OVER (PARTITION BY table_name) = 0 AS insert_ok FROM counts
