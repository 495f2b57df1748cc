SELECT 'tennis_players' AS table_name, 'playerId' AS column_name, count(playerId) AS count, avg(playerId::DOUBLE) AS mean, stddev_samp(playerId::DOUBLE) AS stddev, min(playerId)::DOUBLE AS min, max(playerId)::DOUBLE AS max FROM tennis_players
UNION ALL
SELECT 'tennis_players' AS table_name, 'bornDate' AS column_name, count(bornDate) AS count, avg(bornDate::DOUBLE) AS mean, stddev_samp(bornDate::DOUBLE) AS stddev, min(bornDate)::DOUBLE AS min, max(bornDate)::DOUBLE AS max FROM tennis_players
UNION ALL
SELECT 'tennis_rankings' AS table_name, 'ranking_date' AS column_name, count(ranking_date) AS count, avg(ranking_date::DOUBLE) AS mean, stddev_samp(ranking_date::DOUBLE) AS stddev, min(ranking_date)::DOUBLE AS min, max(ranking_date)::DOUBLE AS max FROM tennis_rankings
UNION ALL
SELECT 'tennis_rankings' AS table_name, 'rank' AS column_name, count(rank) AS count, avg(rank::DOUBLE) AS mean, stddev_samp(rank::DOUBLE) AS stddev, min(rank)::DOUBLE AS min, max(rank)::DOUBLE AS max FROM tennis_rankings
UNION ALL
SELECT 'tennis_rankings' AS table_name, 'player' AS column_name, count(player) AS count, avg(player::DOUBLE) AS mean, stddev_samp(player::DOUBLE) AS stddev, min(player)::DOUBLE AS min, max(player)::DOUBLE AS max FROM tennis_rankings
UNION ALL
SELECT 'tennis_rankings' AS table_name, 'points' AS column_name, count(points) AS count, avg(points::DOUBLE) AS mean, stddev_samp(points::DOUBLE) AS stddev, min(points)::DOUBLE AS min, max(points)::DOUBLE AS max FROM tennis_rankings
UNION ALL
SELECT 'tennis_matches' AS table_name, 'draw_size' AS column_name, count(draw_size) AS count, avg(draw_size::DOUBLE) AS mean, stddev_samp(draw_size::DOUBLE) AS stddev, min(draw_size)::DOUBLE AS min, max(draw_size)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'tourney_date' AS column_name, count(tourney_date) AS count, avg(tourney_date::DOUBLE) AS mean, stddev_samp(tourney_date::DOUBLE) AS stddev, min(tourney_date)::DOUBLE AS min, max(tourney_date)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'match_num' AS column_name, count(match_num) AS count, avg(match_num::DOUBLE) AS mean, stddev_samp(match_num::DOUBLE) AS stddev, min(match_num)::DOUBLE AS min, max(match_num)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_id' AS column_name, count(winner_id) AS count, avg(winner_id::DOUBLE) AS mean, stddev_samp(winner_id::DOUBLE) AS stddev, min(winner_id)::DOUBLE AS min, max(winner_id)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_seed' AS column_name, count(winner_seed) AS count, avg(winner_seed::DOUBLE) AS mean, stddev_samp(winner_seed::DOUBLE) AS stddev, min(winner_seed)::DOUBLE AS min, max(winner_seed)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_ht' AS column_name, count(winner_ht) AS count, avg(winner_ht::DOUBLE) AS mean, stddev_samp(winner_ht::DOUBLE) AS stddev, min(winner_ht)::DOUBLE AS min, max(winner_ht)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_age' AS column_name, count(winner_age) AS count, avg(winner_age::DOUBLE) AS mean, stddev_samp(winner_age::DOUBLE) AS stddev, min(winner_age)::DOUBLE AS min, max(winner_age)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_id' AS column_name, count(loser_id) AS count, avg(loser_id::DOUBLE) AS mean, stddev_samp(loser_id::DOUBLE) AS stddev, min(loser_id)::DOUBLE AS min, max(loser_id)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_seed' AS column_name, count(loser_seed) AS count, avg(loser_seed::DOUBLE) AS mean, stddev_samp(loser_seed::DOUBLE) AS stddev, min(loser_seed)::DOUBLE AS min, max(loser_seed)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_ht' AS column_name, count(loser_ht) AS count, avg(loser_ht::DOUBLE) AS mean, stddev_samp(loser_ht::DOUBLE) AS stddev, min(loser_ht)::DOUBLE AS min, max(loser_ht)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_age' AS column_name, count(loser_age) AS count, avg(loser_age::DOUBLE) AS mean, stddev_samp(loser_age::DOUBLE) AS stddev, min(loser_age)::DOUBLE AS min, max(loser_age)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'best_of' AS column_name, count(best_of) AS count, avg(best_of::DOUBLE) AS mean, stddev_samp(best_of::DOUBLE) AS stddev, min(best_of)::DOUBLE AS min, max(best_of)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'minutes' AS column_name, count(minutes) AS count, avg(minutes::DOUBLE) AS mean, stddev_samp(minutes::DOUBLE) AS stddev, min(minutes)::DOUBLE AS min, max(minutes)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_ace' AS column_name, count(w_ace) AS count, avg(w_ace::DOUBLE) AS mean, stddev_samp(w_ace::DOUBLE) AS stddev, min(w_ace)::DOUBLE AS min, max(w_ace)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_df' AS column_name, count(w_df) AS count, avg(w_df::DOUBLE) AS mean, stddev_samp(w_df::DOUBLE) AS stddev, min(w_df)::DOUBLE AS min, max(w_df)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_svpt' AS column_name, count(w_svpt) AS count, avg(w_svpt::DOUBLE) AS mean, stddev_samp(w_svpt::DOUBLE) AS stddev, min(w_svpt)::DOUBLE AS min, max(w_svpt)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_1stIn' AS column_name, count(w_1stIn) AS count, avg(w_1stIn::DOUBLE) AS mean, stddev_samp(w_1stIn::DOUBLE) AS stddev, min(w_1stIn)::DOUBLE AS min, max(w_1stIn)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_1stWon' AS column_name, count(w_1stWon) AS count, avg(w_1stWon::DOUBLE) AS mean, stddev_samp(w_1stWon::DOUBLE) AS stddev, min(w_1stWon)::DOUBLE AS min, max(w_1stWon)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_2ndWon' AS column_name, count(w_2ndWon) AS count, avg(w_2ndWon::DOUBLE) AS mean, stddev_samp(w_2ndWon::DOUBLE) AS stddev, min(w_2ndWon)::DOUBLE AS min, max(w_2ndWon)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_SvGms' AS column_name, count(w_SvGms) AS count, avg(w_SvGms::DOUBLE) AS mean, stddev_samp(w_SvGms::DOUBLE) AS stddev, min(w_SvGms)::DOUBLE AS min, max(w_SvGms)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_bpSaved' AS column_name, count(w_bpSaved) AS count, avg(w_bpSaved::DOUBLE) AS mean, stddev_samp(w_bpSaved::DOUBLE) AS stddev, min(w_bpSaved)::DOUBLE AS min, max(w_bpSaved)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'w_bpFaced' AS column_name, count(w_bpFaced) AS count, avg(w_bpFaced::DOUBLE) AS mean, stddev_samp(w_bpFaced::DOUBLE) AS stddev, min(w_bpFaced)::DOUBLE AS min, max(w_bpFaced)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_ace' AS column_name, count(l_ace) AS count, avg(l_ace::DOUBLE) AS mean, stddev_samp(l_ace::DOUBLE) AS stddev, min(l_ace)::DOUBLE AS min, max(l_ace)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_df' AS column_name, count(l_df) AS count, avg(l_df::DOUBLE) AS mean, stddev_samp(l_df::DOUBLE) AS stddev, min(l_df)::DOUBLE AS min, max(l_df)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_svpt' AS column_name, count(l_svpt) AS count, avg(l_svpt::DOUBLE) AS mean, stddev_samp(l_svpt::DOUBLE) AS stddev, min(l_svpt)::DOUBLE AS min, max(l_svpt)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_1stIn' AS column_name, count(l_1stIn) AS count, avg(l_1stIn::DOUBLE) AS mean, stddev_samp(l_1stIn::DOUBLE) AS stddev, min(l_1stIn)::DOUBLE AS min, max(l_1stIn)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_1stWon' AS column_name, count(l_1stWon) AS count, avg(l_1stWon::DOUBLE) AS mean, stddev_samp(l_1stWon::DOUBLE) AS stddev, min(l_1stWon)::DOUBLE AS min, max(l_1stWon)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_2ndWon' AS column_name, count(l_2ndWon) AS count, avg(l_2ndWon::DOUBLE) AS mean, stddev_samp(l_2ndWon::DOUBLE) AS stddev, min(l_2ndWon)::DOUBLE AS min, max(l_2ndWon)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_SvGms' AS column_name, count(l_SvGms) AS count, avg(l_SvGms::DOUBLE) AS mean, stddev_samp(l_SvGms::DOUBLE) AS stddev, min(l_SvGms)::DOUBLE AS min, max(l_SvGms)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_bpSaved' AS column_name, count(l_bpSaved) AS count, avg(l_bpSaved::DOUBLE) AS mean, stddev_samp(l_bpSaved::DOUBLE) AS stddev, min(l_bpSaved)::DOUBLE AS min, max(l_bpSaved)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'l_bpFaced' AS column_name, count(l_bpFaced) AS count, avg(l_bpFaced::DOUBLE) AS mean, stddev_samp(l_bpFaced::DOUBLE) AS stddev, min(l_bpFaced)::DOUBLE AS min, max(l_bpFaced)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_rank' AS column_name, count(winner_rank) AS count, avg(winner_rank::DOUBLE) AS mean, stddev_samp(winner_rank::DOUBLE) AS stddev, min(winner_rank)::DOUBLE AS min, max(winner_rank)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'winner_rank_points' AS column_name, count(winner_rank_points) AS count, avg(winner_rank_points::DOUBLE) AS mean, stddev_samp(winner_rank_points::DOUBLE) AS stddev, min(winner_rank_points)::DOUBLE AS min, max(winner_rank_points)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_rank' AS column_name, count(loser_rank) AS count, avg(loser_rank::DOUBLE) AS mean, stddev_samp(loser_rank::DOUBLE) AS stddev, min(loser_rank)::DOUBLE AS min, max(loser_rank)::DOUBLE AS max FROM tennis_matches
UNION ALL
SELECT 'tennis_matches' AS table_name, 'loser_rank_points' AS column_name, count(loser_rank_points) AS count, avg(loser_rank_points::DOUBLE) AS mean, stddev_samp(loser_rank_points::DOUBLE) AS stddev, min(loser_rank_points)::DOUBLE AS min, max(loser_rank_points)::DOUBLE AS max FROM tennis_matches
