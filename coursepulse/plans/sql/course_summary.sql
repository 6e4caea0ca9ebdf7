WITH c AS (
  SELECT courseid, count(DISTINCT userid) AS students, count(*) AS rows, count(DISTINCT depart) AS departments,
         count(DISTINCT num_week) AS weeks, sum(s_all) AS total_events
  FROM user_logs WHERE courseid IS NOT NULL GROUP BY courseid
), g AS (
  SELECT course_id, avg(latest.g) AS mean_grade FROM (SELECT userid AS student_id, courseid AS course_id,
         arg_max(struct_pack(d := depart, s := num_sem, k := kurs, g := namer_level),
                 struct_pack(wn := num_week IS NULL, w := num_week, dn := depart IS NULL, d := depart,
                             sn := num_sem IS NULL, s := num_sem, kn := kurs IS NULL, k := kurs,
                             gn := namer_level IS NULL, g := namer_level)) AS latest,
         max(CASE leveled WHEN 1 THEN 'бакалавриат' WHEN 2 THEN 'магистратура' WHEN 3 THEN 'специалитет' WHEN 4 THEN 'аспирантура' ELSE 'не определено' END) AS education_level,
         max(CASE name_osno WHEN 1 THEN 'бюджет' WHEN 2 THEN 'контракт' ELSE 'не определено' END) AS education_base,
         CAST(sum(s_all) AS INTEGER) AS total_events,
         CAST(sum(s_course_viewed) AS INTEGER) AS total_course_views,
         CAST(sum(s_q_attempt_viewed) AS INTEGER) AS total_quiz_views,
         CAST(sum(s_a_course_module_viewed) AS INTEGER) AS total_module_views,
         CAST(sum(s_a_submission_status_viewed) AS INTEGER) AS total_submissions,
         count(DISTINCT num_week) AS logged_weeks,
         count(DISTINCT CASE WHEN s_all > 0 THEN num_week END) AS active_weeks,
         arg_min(num_week, struct_pack(sn := s_all IS NOT NULL, s := -s_all,
                                       wn := num_week IS NULL, w := num_week)) AS peak_activity_week
  FROM user_logs GROUP BY userid, courseid) WHERE student_id IS NOT NULL GROUP BY course_id
)
SELECT c.*, g.mean_grade FROM c LEFT JOIN g ON c.courseid = g.course_id
