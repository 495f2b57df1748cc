WITH r AS (SELECT uid, ts, sessionId, itemInSession, max(level) AS level
           FROM (SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid, * FROM activity_log) WHERE uid IS NOT NULL
           GROUP BY uid, ts, sessionId, itemInSession),
s AS (SELECT *, lag(level) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession) AS prev FROM r),
st AS (SELECT * FROM s WHERE prev IS NULL OR prev <> level)
SELECT uid AS user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession)) AS valid_to,
       lead(ts) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession) IS NULL AS is_current
FROM st
