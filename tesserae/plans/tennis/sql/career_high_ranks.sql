WITH r AS (SELECT player, ranking_date, min(rank) AS rank FROM tennis_rankings GROUP BY player, ranking_date)
SELECT player, min(rank) AS best_rank, arg_min(ranking_date, (rank, ranking_date)) AS best_rank_first_date, count(*) AS weeks_ranked,
       count(*) FILTER (WHERE rank <= 10) AS weeks_top10
FROM r GROUP BY player
