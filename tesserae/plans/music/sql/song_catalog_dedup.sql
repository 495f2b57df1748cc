SELECT song_id, count(*) AS copies,
       count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year)) AS versions,
       CASE WHEN count(title) = count(*) AND min(title) = max(title) THEN min(title) END AS title,
       CASE WHEN count(artist_id) = count(*) AND min(artist_id) = max(artist_id) THEN min(artist_id) END AS artist_id,
       CAST(CASE WHEN count(year) = count(*) AND min(year) = max(year) THEN min(year) END AS INTEGER) AS year,
       min(duration) AS duration_min, max(duration) AS duration_max
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id
