SELECT courseid, userid, num_week, 's_all_avg' AS column_name, s_all_avg AS value FROM user_logs_legacy WHERE s_all_avg IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(replace(s_all_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_all_avg, ',', '.')) END AS DOUBLE) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 's_course_viewed_avg' AS column_name, s_course_viewed_avg AS value FROM user_logs_legacy WHERE s_course_viewed_avg IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(replace(s_course_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_course_viewed_avg, ',', '.')) END AS DOUBLE) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 's_q_attempt_viewed_avg' AS column_name, s_q_attempt_viewed_avg AS value FROM user_logs_legacy WHERE s_q_attempt_viewed_avg IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(replace(s_q_attempt_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_q_attempt_viewed_avg, ',', '.')) END AS DOUBLE) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 's_a_course_module_viewed_avg' AS column_name, s_a_course_module_viewed_avg AS value FROM user_logs_legacy WHERE s_a_course_module_viewed_avg IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(replace(s_a_course_module_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_a_course_module_viewed_avg, ',', '.')) END AS DOUBLE) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 's_a_submission_status_viewed_avg' AS column_name, s_a_submission_status_viewed_avg AS value FROM user_logs_legacy WHERE s_a_submission_status_viewed_avg IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(replace(s_a_submission_status_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_a_submission_status_viewed_avg, ',', '.')) END AS DOUBLE) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 'namer_level' AS column_name, namer_level AS value FROM user_logs_legacy WHERE namer_level IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(namer_level, ' *[+-]?[0-9]+ *') THEN trim(namer_level) END AS INTEGER) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 'name_osno' AS column_name, name_osno AS value FROM user_logs_legacy WHERE name_osno IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(name_osno, ' *[+-]?[0-9]+ *') THEN trim(name_osno) END AS INTEGER) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 'name_formopril' AS column_name, name_formopril AS value FROM user_logs_legacy WHERE name_formopril IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(name_formopril, ' *[+-]?[0-9]+ *') THEN trim(name_formopril) END AS INTEGER) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 'leveled' AS column_name, leveled AS value FROM user_logs_legacy WHERE leveled IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(leveled, ' *[+-]?[0-9]+ *') THEN trim(leveled) END AS INTEGER) IS NULL
UNION ALL
SELECT courseid, userid, num_week, 'date_vatt' AS column_name, date_vatt AS value FROM user_logs_legacy WHERE date_vatt IS NOT NULL AND CASE WHEN regexp_full_match(date_vatt, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN TRY_CAST(try_strptime(date_vatt, '%d.%m.%Y') AS DATE) END IS NULL
