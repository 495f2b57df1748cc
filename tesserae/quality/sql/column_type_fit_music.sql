WITH e AS (SELECT count_if(userId IS NOT NULL AND (NOT regexp_full_match(userId, '[0-9]+') OR TRY_CAST(userId AS INTEGER) IS NULL))
                + count_if(itemInSession IS NOT NULL AND TRY_CAST(itemInSession AS INTEGER) IS NULL)
                + count_if(sessionId IS NOT NULL AND TRY_CAST(sessionId AS INTEGER) IS NULL)
                + count_if(status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL) AS bad FROM activity_log),
s AS (SELECT count_if(num_songs IS NOT NULL AND TRY_CAST(num_songs AS INTEGER) IS NULL)
           + count_if(year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL) AS bad FROM song_catalog)
SELECT 'staging_events' AS table_name, 'int' AS type, 4 AS columns, 'item_in_session | session_id | status | user_id' AS names, bad AS bad_values FROM e
UNION ALL SELECT 'staging_songs', 'int', 2, 'num_songs | year', bad FROM s
UNION ALL VALUES
  ('staging_events', 'string', 11, 'artist | auth | first_name | gender | last_name | level | location | method | page | song | user_agent', 0),
  ('staging_events', 'double', 2, 'length | registration', 0), ('staging_events', 'timestamp', 1, 'ts', 0), ('staging_events', 'date', 1, 'load_date', 0),
  ('staging_songs', 'string', 5, 'artist_id | artist_location | artist_name | song_id | title', 0),
  ('staging_songs', 'double', 3, 'artist_latitude | artist_longitude | duration', 0)
