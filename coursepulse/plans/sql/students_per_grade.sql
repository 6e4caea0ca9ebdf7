SELECT namer_level AS grade, count(DISTINCT userid) AS students FROM user_logs GROUP BY 1
