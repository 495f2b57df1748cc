SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays FROM (SELECT DISTINCT epoch_ms(e.ts) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong') GROUP BY 1 ORDER BY plays DESC, hour LIMIT 5
