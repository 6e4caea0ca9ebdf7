SELECT d.name, l.namer_level AS grade, count(DISTINCT l.userid) AS students FROM user_logs l JOIN departments d ON l.depart = d.id GROUP BY d.name, l.namer_level
