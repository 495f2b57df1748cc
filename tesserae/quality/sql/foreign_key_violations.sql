WITH m_songplays AS (SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((e.ts // 1000) * 1000) AS start_time, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration)
WHERE e.page = 'NextSong'),
m_users AS (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong'),
m_songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE song_id IS NOT NULL),
m_artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog WHERE artist_id IS NOT NULL),
m_matches AS (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches),
m_players AS (SELECT *, CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END AS ts_bornDate FROM tennis_players
WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND hand IS NOT NULL AND bornDate IS NOT NULL AND country IS NOT NULL),
m_rankings AS (SELECT ranking_date, rank, player, points, CASE WHEN regexp_full_match(CAST(ranking_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ranking_date AS VARCHAR), '%Y%m%d') END AS ts_rankingDate FROM tennis_rankings WHERE points IS NOT NULL)
SELECT 'songplays' AS table_name, 'foreign_key' AS check_name, 'user_id' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_songplays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM m_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'songplays' AS table_name, 'foreign_key' AS check_name, 'song_id' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_songplays WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM m_songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songplays' AS table_name, 'foreign_key' AS check_name, 'artist_id' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_songplays WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM m_artists WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'fact_matches' AS table_name, 'foreign_key' AS check_name, 'winner_id' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_matches WHERE winner_id IS NOT NULL AND winner_id NOT IN (SELECT playerId FROM m_players WHERE playerId IS NOT NULL)
UNION ALL
SELECT 'fact_matches' AS table_name, 'foreign_key' AS check_name, 'loser_id' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_matches WHERE loser_id IS NOT NULL AND loser_id NOT IN (SELECT playerId FROM m_players WHERE playerId IS NOT NULL)
UNION ALL
SELECT 'dim_rankings' AS table_name, 'foreign_key' AS check_name, 'player' AS column_name, count(*) AS observed, count(*) = 0 AS passed FROM m_rankings WHERE player IS NOT NULL AND player NOT IN (SELECT playerId FROM m_players WHERE playerId IS NOT NULL)
