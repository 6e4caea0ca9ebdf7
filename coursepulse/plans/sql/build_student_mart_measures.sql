-- The student x course mart over tables user_logs and departments, in
-- standard SQL. Ratios round half up with integer arithmetic, and NULL
-- placement is spelled out, so engines agree.
WITH enrol AS (
  SELECT userid AS student_id, courseid AS course_id,
         arg_max(struct_pack(d := depart, s := num_sem, k := kurs, g := namer_level),
                 struct_pack(wn := num_week IS NULL, w := num_week, dn := depart IS NULL, d := depart,
                             sn := num_sem IS NULL, s := num_sem, kn := kurs IS NULL, k := kurs,
                             gn := namer_level IS NULL, g := namer_level)) AS latest,
         max(CASE leveled WHEN 1 THEN 'бакалавриат' WHEN 2 THEN 'магистратура'
                          WHEN 3 THEN 'специалитет' WHEN 4 THEN 'аспирантура'
                          ELSE 'не определено' END) AS education_level,
         max(CASE name_osno WHEN 1 THEN 'бюджет' WHEN 2 THEN 'контракт'
                            ELSE 'не определено' END) AS education_base,
         CAST(sum(s_all) AS INTEGER) AS total_events,
         CAST(sum(s_course_viewed) AS INTEGER) AS total_course_views,
         CAST(sum(s_q_attempt_viewed) AS INTEGER) AS total_quiz_views,
         CAST(sum(s_a_course_module_viewed) AS INTEGER) AS total_module_views,
         CAST(sum(s_a_submission_status_viewed) AS INTEGER) AS total_submissions,
         count(DISTINCT num_week) AS logged_weeks,
         count(DISTINCT CASE WHEN s_all > 0 THEN num_week END) AS active_weeks,
         arg_min(num_week, struct_pack(sn := s_all IS NOT NULL, s := -s_all,
                                       wn := num_week IS NULL, w := num_week)) AS peak_activity_week
  FROM user_logs
  GROUP BY userid, courseid
), names AS (
  SELECT id, max(name) AS department_name FROM departments WHERE id IS NOT NULL GROUP BY id
)
SELECT e.student_id, e.course_id,
       e.latest.d AS department_id, n.department_name,
       e.education_level, e.education_base,
       e.latest.s AS semester, e.latest.k AS course_year, e.latest.g AS final_grade,
       e.total_events,
       CASE WHEN e.total_events IS NOT NULL THEN
         CAST(((200 * e.total_events + e.logged_weeks) // (2 * e.logged_weeks)) * 0.01
              AS DECIMAL(10,2)) END AS avg_weekly_events,
       e.total_course_views, e.total_quiz_views, e.total_module_views, e.total_submissions,
       e.peak_activity_week,
       CASE WHEN e.active_weeks > 0 THEN
         CAST(((200 * e.active_weeks + e.logged_weeks) // (2 * e.logged_weeks)) * 0.01
              AS DECIMAL(5,2)) END AS consistency_score,
       CASE ntile(4) OVER (ORDER BY e.total_events ASC NULLS LAST, e.student_id, e.course_id)
         WHEN 1 THEN 'низкая' WHEN 4 THEN 'высокая' ELSE 'средняя' END AS activity_category
FROM enrol e LEFT JOIN names n ON e.latest.d = n.id
