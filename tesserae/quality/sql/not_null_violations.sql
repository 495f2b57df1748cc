SELECT 'songplays' AS table_name, 'not_null' AS check_name, CAST('songplay_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE songplay_id IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE songplay_id IS NULL) = 0 AS passed
UNION ALL
SELECT 'songplays' AS table_name, 'not_null' AS check_name, CAST('start_time' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE start_time IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE start_time IS NULL) = 0 AS passed
UNION ALL
SELECT 'songplays' AS table_name, 'not_null' AS check_name, CAST('user_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE user_id IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong') WHERE user_id IS NULL) = 0 AS passed
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS check_name, CAST('user_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong') WHERE user_id IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong') WHERE user_id IS NULL) = 0 AS passed
UNION ALL
SELECT 'songs' AS table_name, 'not_null' AS check_name, CAST('song_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog) WHERE song_id IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog) WHERE song_id IS NULL) = 0 AS passed
UNION ALL
SELECT 'artists' AS table_name, 'not_null' AS check_name, CAST('artist_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog) WHERE artist_id IS NULL) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog) WHERE artist_id IS NULL) = 0 AS passed
