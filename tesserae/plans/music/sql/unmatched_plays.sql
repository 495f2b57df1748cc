SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END) AS listeners FROM (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date) AS rn_ FROM (SELECT * FROM activity_log WHERE page = 'NextSong')) WHERE rn_ = 1) p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist ORDER BY plays DESC, song, artist
