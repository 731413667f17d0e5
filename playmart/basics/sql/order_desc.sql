SELECT * FROM {{group_count}} ORDER BY dated_plays DESC, song_id
