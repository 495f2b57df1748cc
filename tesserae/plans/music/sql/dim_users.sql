SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM activity_log WHERE page = 'NextSong'
