WITH r AS (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date) AS rn FROM activity_log),
k AS (SELECT * FROM r WHERE rn = 1), x AS (SELECT * FROM r WHERE rn > 1)
SELECT x.sessionId, x.itemInSession, x.file_date, k.file_date AS kept_file_date,
       CASE WHEN same AND x.file_date = k.file_date THEN 'repeat' WHEN same THEN 'resent' ELSE 'conflict' END AS reason
FROM (SELECT x.*, k.file_date AS kfd, (x.artist IS NOT DISTINCT FROM k.artist AND x.auth IS NOT DISTINCT FROM k.auth AND x.firstName IS NOT DISTINCT FROM k.firstName AND x.gender IS NOT DISTINCT FROM k.gender AND x.lastName IS NOT DISTINCT FROM k.lastName AND x.length IS NOT DISTINCT FROM k.length AND x.level IS NOT DISTINCT FROM k.level AND x.location IS NOT DISTINCT FROM k.location AND x.method IS NOT DISTINCT FROM k.method AND x.page IS NOT DISTINCT FROM k.page AND x.registration IS NOT DISTINCT FROM k.registration AND x.song IS NOT DISTINCT FROM k.song AND x.status IS NOT DISTINCT FROM k.status AND x.ts IS NOT DISTINCT FROM k.ts AND x.userAgent IS NOT DISTINCT FROM k.userAgent AND x.userId IS NOT DISTINCT FROM k.userId) AS same
      FROM x JOIN k USING (sessionId, itemInSession)) x
JOIN k USING (sessionId, itemInSession)
