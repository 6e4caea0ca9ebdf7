SELECT l.userid, l.courseid, d.name FROM user_logs l JOIN departments d ON l.depart = d.id
