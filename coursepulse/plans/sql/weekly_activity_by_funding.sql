SELECT CASE name_osno WHEN 1 THEN 'бюджет' WHEN 2 THEN 'контракт' ELSE 'не указано' END AS name_osno,
  num_week, avg(s_all) AS avg_s_all, avg(s_course_viewed) AS avg_s_course_viewed,
  avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM user_logs GROUP BY user_logs.name_osno, num_week
