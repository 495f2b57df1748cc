SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('artist' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(artist) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(artist) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('auth' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(auth) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(auth) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('firstName' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(firstName) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(firstName) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('gender' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(gender) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(gender) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('lastName' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(lastName) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(lastName) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('level' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(level) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(level) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('location' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(location) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(location) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('method' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(method) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(method) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('page' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(page) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(page) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('song' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(song) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(song) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('userAgent' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(userAgent) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(userAgent) > 256) = 0 AS passed
UNION ALL
SELECT 'activity_log' AS table_name, 'max_length' AS check_name, CAST('userId' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM activity_log WHERE length(userId) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM activity_log WHERE length(userId) > 256) = 0 AS passed
UNION ALL
SELECT 'song_catalog' AS table_name, 'max_length' AS check_name, CAST('artist_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM song_catalog WHERE length(artist_id) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM song_catalog WHERE length(artist_id) > 256) = 0 AS passed
UNION ALL
SELECT 'song_catalog' AS table_name, 'max_length' AS check_name, CAST('artist_name' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM song_catalog WHERE length(artist_name) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM song_catalog WHERE length(artist_name) > 256) = 0 AS passed
UNION ALL
SELECT 'song_catalog' AS table_name, 'max_length' AS check_name, CAST('artist_location' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM song_catalog WHERE length(artist_location) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM song_catalog WHERE length(artist_location) > 256) = 0 AS passed
UNION ALL
SELECT 'song_catalog' AS table_name, 'max_length' AS check_name, CAST('song_id' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM song_catalog WHERE length(song_id) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM song_catalog WHERE length(song_id) > 256) = 0 AS passed
UNION ALL
SELECT 'song_catalog' AS table_name, 'max_length' AS check_name, CAST('title' AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM song_catalog WHERE length(title) > 256) AS BIGINT) AS observed, (SELECT count(*) FROM song_catalog WHERE length(title) > 256) = 0 AS passed
