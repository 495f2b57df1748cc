SELECT start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS dayofweek FROM (SELECT start_time, epoch_ms(start_time) AS t FROM (SELECT DISTINCT ts AS start_time FROM activity_log WHERE page = 'NextSong'))
