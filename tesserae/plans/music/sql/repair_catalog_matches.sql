WITH missing AS (SELECT song, artist, count(*) AS plays FROM (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date) AS rn_ FROM activity_log WHERE page = 'NextSong') WHERE rn_ = 1) p
  WHERE song IS NOT NULL AND artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist) GROUP BY song, artist),
ids AS (SELECT trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS t, trim(regexp_replace(lower(artist_name), '[ \t\r\n]+', ' ', 'g')) AS a, count(DISTINCT song_id) AS n, min(song_id) AS id
  FROM song_catalog GROUP BY t, a)
SELECT song, artist, plays, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN id END AS song_id
FROM missing LEFT JOIN ids ON trim(regexp_replace(lower(song), '[ \t\r\n]+', ' ', 'g')) = t AND trim(regexp_replace(lower(artist), '[ \t\r\n]+', ' ', 'g')) = a
