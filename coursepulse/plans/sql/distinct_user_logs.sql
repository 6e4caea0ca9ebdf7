SELECT DISTINCT * FROM user_logs
