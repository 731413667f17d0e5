WITH cells (table_name, column_name, value) AS (
    SELECT 'staging_events', unnest(['page', 'user_id', 'session_id']),
           unnest([page, user_id::VARCHAR, session_id::VARCHAR])
    FROM staging_events
    UNION ALL
    SELECT 'songplays', unnest(['song_id', 'artist_id', 'user_id', 'session_id']),
           unnest([song_id, artist_id, user_id::VARCHAR, session_id::VARCHAR])
    FROM stored_songplays
    UNION ALL
    SELECT 'songs', unnest(['song_id', 'artist_id']), unnest([song_id, artist_id]) FROM stored_songs
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, count(*) AS keys,
       first(value ORDER BY n DESC, value NULLS FIRST) AS top_key, max(n) AS top_rows,
       top_rows / row_count AS top_share, row_count // top_rows AS even_buckets
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY table_name, column_name
