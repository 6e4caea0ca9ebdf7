SELECT d.name, count(DISTINCT l.userid) AS num_students FROM user_logs l LEFT JOIN departments d ON l.depart = d.id WHERE d.name IS NOT NULL GROUP BY d.name
