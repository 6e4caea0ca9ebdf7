SELECT avg(TRY_CAST(CASE WHEN regexp_full_match(replace(s_all_avg, ',', '.'), ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim(replace(s_all_avg, ',', '.')) END AS DOUBLE)) AS avg_activity FROM user_logs_legacy
