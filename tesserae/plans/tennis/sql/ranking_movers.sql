WITH r AS (SELECT player, ranking_date, min(rank) AS rank FROM tennis_rankings GROUP BY player, ranking_date)
SELECT player, ranking_date, rank, lag(ranking_date) OVER w AS prev_date, lag(rank) OVER w AS prev_rank, lag(rank) OVER w - rank AS change
FROM r WINDOW w AS (PARTITION BY player ORDER BY ranking_date)
