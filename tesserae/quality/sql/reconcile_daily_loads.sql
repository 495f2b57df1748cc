WITH c AS (SELECT title, artist_name, round(duration) AS seconds, count(*) AS records FROM song_catalog GROUP BY ALL),
l AS (SELECT file_date, coalesce(page = 'NextSong', false) AS play, records
      FROM activity_log LEFT JOIN c ON song = title AND artist = artist_name AND round(length) = seconds)
SELECT file_date, count(*) AS log_rows, count_if(play) AS plays, count_if(play AND records IS NOT NULL) AS matched,
       count_if(play AND records IS NULL) AS unmatched, coalesce(sum(coalesce(records, 1)) FILTER (play), 0)::BIGINT AS fact_rows
FROM l GROUP BY file_date
