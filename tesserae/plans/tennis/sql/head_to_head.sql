SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b, count(*) AS meetings,
       count(*) FILTER (WHERE winner_id = least(winner_id, loser_id)) AS a_wins,
       count(*) FILTER (WHERE winner_id = greatest(winner_id, loser_id)) AS b_wins, max(tourney_date) AS last_met
FROM (SELECT * FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1) WHERE score <> 'W/O') WHERE winner_id <> loser_id GROUP BY 1, 2
