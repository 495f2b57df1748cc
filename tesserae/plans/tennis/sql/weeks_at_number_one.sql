SELECT player, count(DISTINCT ranking_date) AS weeks, min(ranking_date) AS first_date, max(ranking_date) AS last_date
FROM tennis_rankings WHERE rank = 1 GROUP BY player ORDER BY weeks DESC, player
