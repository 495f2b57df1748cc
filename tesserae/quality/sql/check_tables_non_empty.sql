SELECT 'songplays' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) > 0 AS passed
UNION ALL
SELECT 'users' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong')) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong')) > 0 AS passed
UNION ALL
SELECT 'songs' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE song_id IS NOT NULL)) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE song_id IS NOT NULL)) > 0 AS passed
UNION ALL
SELECT 'artists' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog WHERE artist_id IS NOT NULL)) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog WHERE artist_id IS NOT NULL)) > 0 AS passed
UNION ALL
SELECT 'time' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) > 0 AS passed
