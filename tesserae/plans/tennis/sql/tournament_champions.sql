SELECT tourney_id, match_num, tourney_name, tourney_level, surface, tourney_date, winner_id AS champion_id,
       winner_name AS champion_name, loser_id AS runner_up_id FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE round = 'F'
