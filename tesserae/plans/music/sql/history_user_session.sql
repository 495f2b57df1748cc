SELECT uid AS user_id, sessionId AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END, sessionId, itemInSession ORDER BY file_date DESC) AS rn
      FROM (SELECT * FROM activity_log WHERE artist IS NOT NULL AND artist <> ''))
WHERE rn = 1
