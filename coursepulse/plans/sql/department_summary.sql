SELECT d.name, count(DISTINCT l.courseid) AS courses, count(DISTINCT l.userid) AS students,
  count(DISTINCT CASE WHEN l.userid IS NOT NULL AND l.courseid IS NOT NULL THEN struct_pack(u := l.userid, c := l.courseid) END) AS enrolments,
  sum(l.s_all) AS total_events
FROM user_logs l JOIN departments d ON l.depart = d.id GROUP BY d.name
