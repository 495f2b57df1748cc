WITH m AS (SELECT tourney_id, match_num, tourney_date, winner_id, loser_id FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1)),
r AS (SELECT player, ranking_date, min(rank) AS rank FROM tennis_rankings GROUP BY player, ranking_date)
SELECT m.tourney_id, m.match_num, m.winner_id, w.rank AS winner_rank, w.ranking_date AS winner_rank_date,
       m.loser_id, l.rank AS loser_rank, l.ranking_date AS loser_rank_date
FROM m
ASOF LEFT JOIN r w ON w.player = m.winner_id AND w.ranking_date <= m.tourney_date
ASOF LEFT JOIN r l ON l.player = m.loser_id AND l.ranking_date <= m.tourney_date
