WITH m AS (SELECT DISTINCT tourney_id, match_num, lower(regexp_replace(tourney_name, '^\s+|\s+$', '', 'g')) AS tournament, winner_id, loser_id, round,
                  score IS DISTINCT FROM 'W/O' AS played FROM tennis_matches),
s AS (SELECT winner_id AS player_id, true AS won, * FROM m UNION ALL SELECT loser_id, false, * FROM m),
r AS (SELECT * FROM (VALUES ('RR', 1), ('R128', 2), ('R64', 3), ('R32', 4), ('R16', 5), ('QF', 6), ('SF', 7), ('F', 8)) AS t(round, step))
SELECT player_id, tournament, count(DISTINCT tourney_id) AS editions, arg_max(r.round, r.step) AS best_round,
       count_if(won AND s.round = 'F') AS titles, count_if(won AND played) AS wins, count_if(NOT won AND played) AS losses
FROM s LEFT JOIN r ON r.round = s.round WHERE player_id IS NOT NULL GROUP BY player_id, tournament
