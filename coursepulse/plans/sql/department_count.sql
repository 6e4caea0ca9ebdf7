SELECT count(DISTINCT depart) AS departments FROM user_logs
