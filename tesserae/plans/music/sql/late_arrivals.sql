SELECT file_date, event_date, CAST(file_date - event_date AS INTEGER) AS days_late, count(*) AS rows
FROM (SELECT file_date, CAST(epoch_ms(ts) AS DATE) AS event_date FROM activity_log) WHERE file_date > event_date
GROUP BY file_date, event_date
