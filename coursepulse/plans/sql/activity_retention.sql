WITH active AS (
  SELECT DISTINCT userid, courseid, num_week FROM user_logs
  WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0
), enrolments AS (
  SELECT userid, courseid, min(num_week) AS start_week, max(num_week) AS last_week FROM active GROUP BY userid, courseid
), grid AS (
  SELECT start_week, CAST(unnest(range(0, (SELECT max(num_week) FROM user_logs) - start_week + 1)) AS INT) AS k
  FROM (SELECT DISTINCT start_week FROM enrolments)
)
SELECT g.start_week, g.k AS weeks_since_start, count(*) AS enrolments, count(a.userid) AS active,
       count(*) FILTER (e.last_week < g.start_week + g.k) AS not_returning, count(a.userid) / count(*) AS retention
FROM grid g JOIN enrolments e ON e.start_week = g.start_week
LEFT JOIN active a ON a.userid = e.userid AND a.courseid = e.courseid AND a.num_week = g.start_week + g.k
GROUP BY g.start_week, g.k
