SELECT l.num_week, d.name, avg(l.s_all) AS avg_s_all,
  count(DISTINCT CASE WHEN l.s_all > 0 THEN l.userid END) AS active_students
FROM user_logs l JOIN departments d ON l.depart = d.id WHERE l.num_week IS NOT NULL GROUP BY l.num_week, d.name
