WITH verdicts AS (
    SELECT rtrim(artist, ' ') AS artist, rtrim(song, ' ') AS song, user_id,
           first(page ORDER BY ts DESC NULLS LAST, item_session DESC NULLS LAST, page DESC) AS page
    FROM staging_events
    WHERE page IN ('Like', 'Dislike') AND COLUMNS(['user_id', 'artist', 'song']) IS NOT NULL
    GROUP BY 1, 2, 3
),
votes AS (
    SELECT artist, song, count(*) AS n, count(*) FILTER (page = 'Like') AS likes, likes / n AS p,
           1.96::DOUBLE AS z
    FROM verdicts
    GROUP BY artist, song
)
SELECT artist, song, likes, n - likes AS dislikes,
       if(likes = 0, 0,
          (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       ) AS approval
FROM votes
