SELECT f.tourney_id, f.ts_tourneyDate, f.tourney_name, f.tourney_level, f.score, p.firstName, p.lastName, p.hand, p.country
FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches) f JOIN (SELECT *, CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END AS ts_bornDate FROM tennis_players
WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND hand IS NOT NULL AND bornDate IS NOT NULL AND country IS NOT NULL) p ON f.winner_id = p.playerId AND p.country = 'COL'
ORDER BY p.lastName DESC
