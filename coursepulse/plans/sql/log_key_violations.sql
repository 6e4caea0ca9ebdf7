WITH k AS (
  SELECT userid, courseid, num_week, count(*) AS row_count FROM user_logs GROUP BY ALL
), dr AS (
  SELECT userid, courseid, num_week, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM user_logs) GROUP BY ALL
)
SELECT k.userid, k.courseid, k.num_week, row_count, distinct_rows,
       (k.userid IS NULL OR k.courseid IS NULL OR k.num_week IS NULL) AS has_null
FROM k JOIN dr ON k.userid IS NOT DISTINCT FROM dr.userid AND k.courseid IS NOT DISTINCT FROM dr.courseid
             AND k.num_week IS NOT DISTINCT FROM dr.num_week
WHERE row_count > 1 OR k.userid IS NULL OR k.courseid IS NULL OR k.num_week IS NULL
