-- Without the generated songplay_id.
WITH plays AS (
    SELECT *, 1 AS delivery FROM staging_events
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM {{accepted_events}}
),
catalog AS (
    SELECT *, 1 AS delivery FROM staging_songs
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM {{load_json_auto}}
),
offered AS (
    SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
           greatest(p.delivery, c.delivery) AS due
    FROM plays p JOIN catalog c
      ON rtrim(artist, ' ') = rtrim(artist_name, ' ') AND rtrim(song, ' ') = rtrim(title, ' ')
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (songplay_id), 0 FROM stored_songplays
)
SELECT * EXCLUDE (due), min(due) AS delivery FROM offered GROUP BY ALL HAVING min(due) > 0
