SELECT DISTINCT song_id, title, artist_name FROM song_catalog c
WHERE song_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM activity_log e WHERE e.page = 'NextSong' AND e.song = c.title AND e.artist = c.artist_name)
