SELECT *, CASE WHEN regexp_full_match(CAST(bornDate AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(bornDate AS VARCHAR), '%Y%m%d') END AS ts_bornDate FROM tennis_players
WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND hand IS NOT NULL AND bornDate IS NOT NULL AND country IS NOT NULL
