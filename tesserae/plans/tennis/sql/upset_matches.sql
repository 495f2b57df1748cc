SELECT tourney_id, match_num, tourney_date, winner_id, loser_id, winner_rank, loser_rank, winner_rank - loser_rank AS rank_gap
FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE winner_rank IS NOT NULL AND loser_rank IS NOT NULL AND winner_rank > loser_rank
