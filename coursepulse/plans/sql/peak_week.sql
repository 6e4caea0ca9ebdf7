SELECT num_week FROM (SELECT num_week, avg(s_all) AS a FROM user_logs GROUP BY num_week) ORDER BY a DESC NULLS FIRST, num_week ASC NULLS LAST LIMIT 1
