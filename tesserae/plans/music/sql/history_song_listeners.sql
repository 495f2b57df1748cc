SELECT song, uid AS user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid, row_number() OVER (PARTITION BY song, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END ORDER BY ts DESC, file_date DESC) AS rn
      FROM (SELECT * FROM activity_log WHERE artist IS NOT NULL AND artist <> ''))
WHERE rn = 1
