SELECT user_id, session_id, min(ts) AS started, max(ts) AS ended, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Advert') AS adverts,
       list(page ORDER BY ts, item_session NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, item_session NULLS FIRST, page NULLS FIRST)[-1] AS exit_page,
       count(DISTINCT level) > 1 AS level_changed
FROM {{session_events}}
GROUP BY user_id, session_id
