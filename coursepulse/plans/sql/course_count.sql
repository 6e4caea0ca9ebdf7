SELECT count(DISTINCT courseid) AS courses FROM user_logs
