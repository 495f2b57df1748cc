WITH ids AS (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid FROM activity_log),
gone AS (SELECT DISTINCT uid FROM ids WHERE page = 'Cancellation Confirmation' AND uid IS NOT NULL),
s AS (SELECT *, false AS after FROM ids UNION ALL SELECT *, true FROM ids WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.uid = ids.uid)),
h AS (SELECT * FROM s WHERE artist <> ''),
t AS (SELECT 'staging_events' AS table_name, after FROM s
      UNION ALL SELECT 'songplays', after FROM s LEFT JOIN song_catalog c ON song = title AND artist = artist_name AND round(length) = round(c.duration) WHERE page = 'NextSong'
      UNION ALL SELECT 'users', after FROM (SELECT DISTINCT after, uid, firstName, lastName, gender, level FROM s WHERE page = 'NextSong')
      UNION ALL SELECT 'history_session_item', after FROM (SELECT DISTINCT after, sessionId, itemInSession FROM h)
      UNION ALL SELECT 'history_user_session', after FROM (SELECT DISTINCT after, uid, sessionId, itemInSession FROM h)
      UNION ALL SELECT 'history_song_listeners', after FROM (SELECT DISTINCT after, song, uid FROM h))
SELECT table_name, count(*) FILTER (WHERE NOT after) AS rows_before, count(*) FILTER (WHERE after) AS rows_after FROM t GROUP BY table_name
