SELECT 'tennis_players' AS table_name, 'bornDate' AS column_name, bornDate AS value, count(*) AS rows FROM tennis_players WHERE bornDate IS NOT NULL AND (CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END) IS NULL GROUP BY bornDate
UNION ALL
SELECT 'tennis_rankings' AS table_name, 'ranking_date' AS column_name, ranking_date AS value, count(*) AS rows FROM tennis_rankings WHERE ranking_date IS NOT NULL AND (CASE WHEN regexp_full_match(CAST(ranking_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ranking_date AS VARCHAR), '%Y%m%d') END) IS NULL GROUP BY ranking_date
UNION ALL
SELECT 'tennis_matches' AS table_name, 'tourney_date' AS column_name, tourney_date AS value, count(*) AS rows FROM tennis_matches WHERE tourney_date IS NOT NULL AND (CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END) IS NULL GROUP BY tourney_date
