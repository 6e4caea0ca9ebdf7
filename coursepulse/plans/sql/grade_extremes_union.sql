SELECT 'Отличники' AS category, * FROM (SELECT d.name, count(DISTINCT l.userid) AS student_count
  FROM user_logs l JOIN departments d ON l.depart = d.id WHERE l.namer_level = 5 GROUP BY d.name
  ORDER BY student_count DESC, d.name ASC NULLS LAST LIMIT 1)
UNION ALL SELECT 'Двоечники', * FROM (SELECT d.name, count(DISTINCT l.userid) AS student_count
  FROM user_logs l JOIN departments d ON l.depart = d.id WHERE l.namer_level = 2 GROUP BY d.name
  ORDER BY student_count DESC, d.name ASC NULLS LAST LIMIT 1)
