SELECT ts, CAST(day(ts) AS INTEGER) AS day, CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek FROM (SELECT DISTINCT ts_tourneyDate AS ts FROM (SELECT * EXCLUDE (winner_seed, winner_entry, winner_ioc, loser_seed, loser_entry, w_ace, l_ace, w_svpt, l_svpt, w_1stIn, l_1stIn, w_SvGms, l_SvGms, w_bpSaved, w_bpFaced, l_bpSaved, l_bpFaced), CASE WHEN regexp_full_match(CAST(tourney_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') END AS ts_tourneyDate FROM tennis_matches))
