SELECT num_week, leveled, CASE leveled WHEN 1 THEN 'бакалавриат' WHEN 2 THEN 'магистратура' WHEN 3 THEN 'специалитет' WHEN 4 THEN 'аспирантура' ELSE 'не определено' END AS level_label, avg(s_all) AS avg_s_all,
  avg(s_course_viewed) AS avg_s_course_viewed, avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed,
  avg(s_a_submission_status_viewed) AS avg_s_submission
FROM user_logs WHERE num_week IS NOT NULL AND leveled IS NOT NULL GROUP BY num_week, leveled
