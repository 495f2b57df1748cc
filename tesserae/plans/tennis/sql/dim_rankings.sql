SELECT ranking_date, rank, player, points, CASE WHEN regexp_full_match(CAST(ranking_date AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(ranking_date AS VARCHAR), '%Y%m%d') END AS ts_rankingDate FROM tennis_rankings WHERE points IS NOT NULL
