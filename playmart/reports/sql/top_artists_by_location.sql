WITH tally AS (
    SELECT location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM stored_songplays
    WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT location,
       row_number() OVER (
           PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id
       )::INTEGER AS artist_rank,
       artist_id,
       (SELECT min(name) FROM stored_artists a WHERE a.artist_id = tally.artist_id) AS name,
       listeners, plays,
       (plays / sum(plays) OVER (PARTITION BY location))
           / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM tally
QUALIFY artist_rank <= 5
