SELECT sessionId AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session, artist, song, length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date DESC) AS rn FROM (SELECT * FROM activity_log WHERE artist IS NOT NULL AND artist <> ''))
WHERE rn = 1
