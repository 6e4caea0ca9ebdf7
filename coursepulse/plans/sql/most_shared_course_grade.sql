WITH s AS (
  SELECT l.courseid, count(DISTINCT d.name) AS dep_count FROM user_logs l JOIN departments d ON l.depart = d.id GROUP BY l.courseid
  HAVING count(DISTINCT d.name) > 1 ORDER BY dep_count DESC, l.courseid ASC NULLS LAST LIMIT 1)
SELECT avg(namer_level) AS avg_grade FROM user_logs WHERE courseid = (SELECT courseid FROM s)
