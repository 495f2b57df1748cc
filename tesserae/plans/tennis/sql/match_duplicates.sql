SELECT tourney_id, match_num, count(*) AS copies, count(DISTINCT m) = 1 AS identical
FROM tennis_matches m GROUP BY tourney_id, match_num HAVING count(*) > 1
