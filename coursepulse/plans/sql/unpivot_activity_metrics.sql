SELECT userid, courseid, num_week, 's_all' AS metric, CAST(s_all AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_all_avg' AS metric, CAST(s_all_avg AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_course_viewed' AS metric, CAST(s_course_viewed AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_course_viewed_avg' AS metric, CAST(s_course_viewed_avg AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_q_attempt_viewed' AS metric, CAST(s_q_attempt_viewed AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_q_attempt_viewed_avg' AS metric, CAST(s_q_attempt_viewed_avg AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_a_course_module_viewed' AS metric, CAST(s_a_course_module_viewed AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_a_course_module_viewed_avg' AS metric, CAST(s_a_course_module_viewed_avg AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_a_submission_status_viewed' AS metric, CAST(s_a_submission_status_viewed AS DOUBLE) AS value FROM user_logs
UNION ALL
SELECT userid, courseid, num_week, 's_a_submission_status_viewed_avg' AS metric, CAST(s_a_submission_status_viewed_avg AS DOUBLE) AS value FROM user_logs
