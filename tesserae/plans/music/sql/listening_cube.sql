SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT uid) AS listeners, sum(coalesce(length, 0)) AS listen_seconds
FROM (SELECT isodow(epoch_ms(ts)) - 1 AS weekday, hour(epoch_ms(ts)) AS hour, level, length, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid FROM (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date) AS rn_ FROM activity_log) WHERE rn_ = 1 AND page = 'NextSong'))
GROUP BY CUBE (weekday, hour, level)
