WITH c AS (SELECT user_id, count(*) AS plays FROM (SELECT DISTINCT epoch_ms(e.ts) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong') WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT uid, firstName, gender FROM (
        SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid, firstName, gender,
               row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END ORDER BY ts DESC, sessionId DESC, itemInSession DESC, file_date DESC) AS rn
        FROM activity_log WHERE page = 'NextSong') WHERE rn = 1)
SELECT plays, user_id, firstName AS first_name, gender FROM c LEFT JOIN n ON c.user_id = n.uid
ORDER BY plays DESC, user_id
