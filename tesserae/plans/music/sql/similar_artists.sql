WITH e AS (SELECT * FROM activity_log
           QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_date) = 1),
h AS (SELECT DISTINCT sessionId, artist FROM e WHERE page = 'NextSong' AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM h GROUP BY artist),
p AS (SELECT x.artist, y.artist AS similar_artist, count(*) AS shared_sessions
      FROM h x JOIN h y ON x.sessionId = y.sessionId AND x.artist <> y.artist GROUP BY ALL),
s AS (SELECT p.*, shared_sessions / (a.n + b.n - shared_sessions) AS similarity
      FROM p JOIN n a ON a.artist = p.artist JOIN n b ON b.artist = p.similar_artist)
SELECT * FROM s
QUALIFY row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared_sessions DESC, similar_artist) <= 10
