SELECT nullif(regexp_extract(user_agent, '^[^ /]*'), '') AS product,
       nullif(regexp_extract(user_agent, '^[^ /]*/([^ ]*)', 1), '') AS version,
       nullif(trim(regexp_extract(user_agent, '^[^(]*\([^)]*;([^);]*)\)', 1), ' '), '') AS device,
       count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS failures,
       failures / requests AS failure_rate
FROM staging_events
GROUP BY 1, 2, 3
