SELECT winner_ioc, CAST(tourney_date // 10000 AS INTEGER) AS season, count(*) AS titles, count(DISTINCT winner_id) AS champions
FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE round = 'F' GROUP BY 1, 2
