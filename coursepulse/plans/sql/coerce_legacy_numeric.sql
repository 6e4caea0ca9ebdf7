SELECT courseid, userid, num_week, CAST(s_all AS DOUBLE) AS s_all, TRY_CAST(CASE WHEN regexp_full_match(trim(s_all_avg), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN trim(s_all_avg) END AS DOUBLE) AS s_all_avg, CAST(s_course_viewed AS DOUBLE) AS s_course_viewed, TRY_CAST(CASE WHEN regexp_full_match(trim(s_course_viewed_avg), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN trim(s_course_viewed_avg) END AS DOUBLE) AS s_course_viewed_avg, CAST(s_q_attempt_viewed AS DOUBLE) AS s_q_attempt_viewed, TRY_CAST(CASE WHEN regexp_full_match(trim(s_q_attempt_viewed_avg), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN trim(s_q_attempt_viewed_avg) END AS DOUBLE) AS s_q_attempt_viewed_avg, CAST(s_a_course_module_viewed AS DOUBLE) AS s_a_course_module_viewed, TRY_CAST(CASE WHEN regexp_full_match(trim(s_a_course_module_viewed_avg), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN trim(s_a_course_module_viewed_avg) END AS DOUBLE) AS s_a_course_module_viewed_avg, CAST(s_a_submission_status_viewed AS DOUBLE) AS s_a_submission_status_viewed, TRY_CAST(CASE WHEN regexp_full_match(trim(s_a_submission_status_viewed_avg), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') THEN trim(s_a_submission_status_viewed_avg) END AS DOUBLE) AS s_a_submission_status_viewed_avg FROM user_logs_legacy
