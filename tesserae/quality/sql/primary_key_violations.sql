SELECT 'songplays' AS table_name, 'primary_key' AS check_name, CAST('songplay_id' AS VARCHAR) AS column_name, CAST(((SELECT count(*) FROM (SELECT songplay_id AS k, count(*) OVER (PARTITION BY songplay_id) AS c FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) WHERE k IS NULL OR c > 1)) AS BIGINT) AS observed, ((SELECT count(*) FROM (SELECT songplay_id AS k, count(*) OVER (PARTITION BY songplay_id) AS c FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')) WHERE k IS NULL OR c > 1)) = 0 AS passed
UNION ALL
SELECT 'users' AS table_name, 'primary_key' AS check_name, CAST('user_id' AS VARCHAR) AS column_name, CAST(((SELECT count(*) FROM (SELECT user_id AS k, count(*) OVER (PARTITION BY user_id) AS c FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong')) WHERE k IS NULL OR c > 1)) AS BIGINT) AS observed, ((SELECT count(*) FROM (SELECT user_id AS k, count(*) OVER (PARTITION BY user_id) AS c FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong')) WHERE k IS NULL OR c > 1)) = 0 AS passed
UNION ALL
SELECT 'songs' AS table_name, 'primary_key' AS check_name, CAST('song_id' AS VARCHAR) AS column_name, CAST(((SELECT count(*) FROM (SELECT song_id AS k, count(*) OVER (PARTITION BY song_id) AS c FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE song_id IS NOT NULL)) WHERE k IS NULL OR c > 1)) AS BIGINT) AS observed, ((SELECT count(*) FROM (SELECT song_id AS k, count(*) OVER (PARTITION BY song_id) AS c FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE song_id IS NOT NULL)) WHERE k IS NULL OR c > 1)) = 0 AS passed
UNION ALL
SELECT 'time' AS table_name, 'primary_key' AS check_name, CAST('start_time' AS VARCHAR) AS column_name, CAST(((SELECT count(*) FROM (SELECT start_time AS k, count(*) OVER (PARTITION BY start_time) AS c FROM (SELECT DISTINCT * FROM (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')))) WHERE k IS NULL OR c > 1)) AS BIGINT) AS observed, ((SELECT count(*) FROM (SELECT start_time AS k, count(*) OVER (PARTITION BY start_time) AS c FROM (SELECT DISTINCT * FROM (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong')))) WHERE k IS NULL OR c > 1)) = 0 AS passed
