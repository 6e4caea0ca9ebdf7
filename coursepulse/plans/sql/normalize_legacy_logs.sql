SELECT courseid,
       userid,
       num_week,
       s_all,
       TRY_CAST(CASE WHEN regexp_full_match(replace(s_all_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_all_avg, ',', '.')) END AS DOUBLE) AS s_all_avg,
       s_course_viewed,
       TRY_CAST(CASE WHEN regexp_full_match(replace(s_course_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_course_viewed_avg, ',', '.')) END AS DOUBLE) AS s_course_viewed_avg,
       s_q_attempt_viewed,
       TRY_CAST(CASE WHEN regexp_full_match(replace(s_q_attempt_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_q_attempt_viewed_avg, ',', '.')) END AS DOUBLE) AS s_q_attempt_viewed_avg,
       s_a_course_module_viewed,
       TRY_CAST(CASE WHEN regexp_full_match(replace(s_a_course_module_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_a_course_module_viewed_avg, ',', '.')) END AS DOUBLE) AS s_a_course_module_viewed_avg,
       s_a_submission_status_viewed,
       TRY_CAST(CASE WHEN regexp_full_match(replace(s_a_submission_status_viewed_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_a_submission_status_viewed_avg, ',', '.')) END AS DOUBLE) AS s_a_submission_status_viewed_avg,
       TRY_CAST(CASE WHEN regexp_full_match(namer_level, ' *[+-]?[0-9]+ *') THEN trim(namer_level) END AS INTEGER) AS namer_level,
       name_vatt,
       depart,
       TRY_CAST(CASE WHEN regexp_full_match(name_osno, ' *[+-]?[0-9]+ *') THEN trim(name_osno) END AS INTEGER) AS name_osno,
       TRY_CAST(CASE WHEN regexp_full_match(name_formopril, ' *[+-]?[0-9]+ *') THEN trim(name_formopril) END AS INTEGER) AS name_formopril,
       TRY_CAST(CASE WHEN regexp_full_match(leveled, ' *[+-]?[0-9]+ *') THEN trim(leveled) END AS INTEGER) AS leveled,
       num_sem,
       kurs,
       CASE WHEN regexp_full_match(date_vatt, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN TRY_CAST(try_strptime(date_vatt, '%d.%m.%Y') AS DATE) END AS date_vatt
FROM user_logs_legacy
