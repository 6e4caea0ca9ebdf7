SELECT userid, courseid, count(DISTINCT depart) AS departments_seen,
  arg_min(depart, struct_pack(w := num_week, d := depart)) FILTER (WHERE num_week IS NOT NULL AND depart IS NOT NULL) AS first_depart,
  arg_max(depart, struct_pack(w := num_week, d := depart)) FILTER (WHERE num_week IS NOT NULL AND depart IS NOT NULL) AS last_depart
FROM user_logs GROUP BY userid, courseid HAVING count(DISTINCT depart) > 1
