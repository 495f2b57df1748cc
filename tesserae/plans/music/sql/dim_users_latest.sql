SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level, epoch_ms(lo) AS first_seen, epoch_ms(hi) AS last_seen
FROM (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid,
             row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn,
             min(ts) OVER (PARTITION BY CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END) AS lo, max(ts) OVER (PARTITION BY CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END) AS hi
      FROM activity_log)
WHERE rn = 1 AND uid IS NOT NULL
