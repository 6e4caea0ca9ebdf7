WITH taken AS (
  SELECT DISTINCT userid, courseid, date_vatt FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL
)
SELECT a.courseid AS course_a, b.courseid AS course_b, count(DISTINCT a.userid) AS common_students,
       count(DISTINCT a.userid) FILTER (a.date_vatt = b.date_vatt) AS same_day_students
FROM taken a JOIN taken b ON a.userid = b.userid AND a.courseid < b.courseid
GROUP BY a.courseid, b.courseid
