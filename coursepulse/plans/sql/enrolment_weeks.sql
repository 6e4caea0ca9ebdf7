SELECT userid, courseid, min(num_week) AS first_week, max(num_week) AS last_week,
  count(DISTINCT num_week) AS logged_weeks, count(DISTINCT CASE WHEN s_all > 0 THEN num_week END) AS active_weeks,
  count(DISTINCT num_week) - count(DISTINCT CASE WHEN s_all > 0 THEN num_week END) AS idle_weeks,
  coalesce(max(num_week) - min(num_week) + 1 - count(DISTINCT num_week), 0) AS missing_weeks
FROM user_logs GROUP BY userid, courseid
