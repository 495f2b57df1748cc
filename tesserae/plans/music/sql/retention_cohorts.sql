WITH active AS (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM activity_log),
first AS (SELECT uid, min(week) AS cohort FROM active WHERE uid IS NOT NULL GROUP BY uid),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort AS cohort_week, CAST((week - cohort) // 7 AS INTEGER) AS weeks_later, n AS cohort_users, count(*) AS active_users, count(*) / n AS retention
FROM active JOIN first USING (uid) JOIN size USING (cohort) GROUP BY cohort, week, n
