SELECT userid, courseid, count(*) AS rows, count(DISTINCT num_week) AS logged_weeks
FROM user_logs GROUP BY userid, courseid HAVING coalesce(max(CASE WHEN s_all > 0 THEN 1 END), 0) = 0
