WITH latest AS (
  SELECT userid, courseid, namer_level, row_number() OVER (
    PARTITION BY userid, courseid
    ORDER BY num_week DESC NULLS FIRST, depart DESC NULLS FIRST, num_sem DESC NULLS FIRST,
             kurs DESC NULLS FIRST, namer_level DESC NULLS FIRST) AS place
  FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL
), grades AS (
  SELECT userid, count(*) AS courses, avg(namer_level) AS mean_grade,
         count(*) FILTER (namer_level = 2) AS failed_courses
  FROM latest WHERE place = 1 GROUP BY userid
), busiest AS (
  SELECT userid, courseid, row_number() OVER (PARTITION BY userid ORDER BY events DESC, courseid) AS place
  FROM (SELECT userid, courseid, sum(s_all) AS events FROM user_logs WHERE courseid IS NOT NULL GROUP BY ALL)
  WHERE events IS NOT NULL
), students AS (
  SELECT userid, sum(s_all) AS total_events, count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks
  FROM user_logs WHERE userid IS NOT NULL GROUP BY userid
)
SELECT s.userid, coalesce(g.courses, 0) AS courses, s.total_events, s.active_weeks, g.mean_grade,
       coalesce(g.failed_courses, 0) AS failed_courses, b.courseid AS top_course
FROM students s LEFT JOIN grades g USING (userid) LEFT JOIN busiest b ON b.userid = s.userid AND b.place = 1
