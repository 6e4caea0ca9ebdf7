SELECT count(*) AS shared_courses FROM (SELECT courseid FROM user_logs GROUP BY courseid HAVING count(DISTINCT depart) > 1)
