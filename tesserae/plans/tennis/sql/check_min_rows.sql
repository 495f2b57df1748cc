SELECT 'fact_matches' AS table_name, 'min_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches)) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches)) >= 1 AS passed
UNION ALL
SELECT 'dim_players' AS table_name, 'min_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT *, CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END AS ts_bornDate FROM tennis_players
WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND hand IS NOT NULL AND bornDate IS NOT NULL AND country IS NOT NULL)) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT *, CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END AS ts_bornDate FROM tennis_players
WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND hand IS NOT NULL AND bornDate IS NOT NULL AND country IS NOT NULL)) >= 1 AS passed
UNION ALL
SELECT 'dim_rankings' AS table_name, 'min_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT ranking_date, rank, player, points, CASE WHEN regexp_full_match(CAST(ranking_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ranking_date AS VARCHAR), '%Y%m%d') END AS ts_rankingDate FROM tennis_rankings WHERE points IS NOT NULL)) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT ranking_date, rank, player, points, CASE WHEN regexp_full_match(CAST(ranking_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ranking_date AS VARCHAR), '%Y%m%d') END AS ts_rankingDate FROM tennis_rankings WHERE points IS NOT NULL)) >= 1 AS passed
UNION ALL
SELECT 'dim_match_dates' AS table_name, 'min_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST((SELECT count(*) FROM (SELECT ts, CAST(day(ts) AS INTEGER) AS day, CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek FROM (SELECT DISTINCT ts_tourneyDate AS ts FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches)))) AS BIGINT) AS observed, (SELECT count(*) FROM (SELECT ts, CAST(day(ts) AS INTEGER) AS day, CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek FROM (SELECT DISTINCT ts_tourneyDate AS ts FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches)))) >= 1 AS passed
