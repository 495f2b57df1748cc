WITH s AS (SELECT winner_id AS player_id, w_ace AS ace, w_df AS df, w_svpt AS svpt, w_1stIn AS fin, w_1stWon AS fwon, w_bpSaved AS bps, w_bpFaced AS bpf FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1)
           UNION ALL SELECT loser_id, l_ace, l_df, l_svpt, l_1stIn, l_1stWon, l_bpSaved, l_bpFaced FROM (SELECT * FROM tennis_matches QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1))
SELECT player_id, count(*) AS matches, coalesce(sum(ace), 0) AS aces, coalesce(sum(df), 0) AS double_faults,
       coalesce(sum(fin), 0) / nullif(coalesce(sum(svpt), 0), 0) AS first_in_pct,
       coalesce(sum(fwon), 0) / nullif(coalesce(sum(fin), 0), 0) AS first_won_pct,
       coalesce(sum(bps), 0) / nullif(coalesce(sum(bpf), 0), 0) AS bp_saved_pct
FROM s WHERE svpt IS NOT NULL GROUP BY player_id
