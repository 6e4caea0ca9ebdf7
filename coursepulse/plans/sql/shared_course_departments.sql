SELECT l.courseid, count(DISTINCT d.name) AS dep_count,
  string_agg(DISTINCT d.name, ', ' ORDER BY d.name) AS departments
FROM user_logs l JOIN departments d ON l.depart = d.id GROUP BY l.courseid HAVING count(DISTINCT d.name) > 1
