SELECT player_id, surface, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses,
       count(*) FILTER (WHERE won) / count(*) AS win_pct
FROM (SELECT winner_id AS player_id, TRUE AS won, surface FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE score <> 'W/O') WHERE surface IS NOT NULL)
UNION ALL SELECT loser_id AS player_id, FALSE AS won, surface FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE score <> 'W/O') WHERE surface IS NOT NULL)) GROUP BY player_id, surface
