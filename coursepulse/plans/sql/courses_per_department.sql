SELECT d.name, count(DISTINCT l.courseid) AS course_sum FROM user_logs l JOIN departments d ON l.depart = d.id GROUP BY d.name
