SELECT num_sem, count(DISTINCT userid) AS num_students FROM user_logs WHERE num_sem IS NOT NULL GROUP BY num_sem
