WITH active AS (
  SELECT DISTINCT userid, courseid, num_week FROM user_logs
  WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0
), breaks AS (
  SELECT *, num_week - lag(num_week) OVER (PARTITION BY userid, courseid ORDER BY num_week) - 1 AS gap
  FROM active
)
SELECT userid, courseid, min(num_week) AS first_active_week, max(num_week) AS last_active_week,
       coalesce(max(gap), 0) AS longest_gap,
       (SELECT max(num_week) FROM user_logs) - max(num_week) AS weeks_since_active
FROM breaks GROUP BY userid, courseid
