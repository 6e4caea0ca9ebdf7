SELECT num_week, avg(s_all) AS avg_s_all FROM user_logs GROUP BY num_week
