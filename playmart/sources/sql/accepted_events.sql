-- The log lines that can be loaded, as staging rows with their file.
SELECT texts[1] AS artist, texts[2] AS auth, texts[3] AS first_name, texts[4] AS gender,
       wholes[5] AS item_session, texts[6] AS last_name, wholes[7] AS length, texts[8] AS level,
       texts[9] AS location, texts[10] AS method, texts[11] AS page, wholes[12] AS registration,
       wholes[13] AS session_id, texts[14] AS song, wholes[15] AS status,
       epoch_ms(wholes[16]) AS ts, texts[17] AS user_agent, wholes[18] AS user_id, file_path
FROM {{checked_records}}
WHERE source = 'events' AND reason IS NULL
