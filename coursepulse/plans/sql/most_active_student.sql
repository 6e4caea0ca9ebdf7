SELECT userid, sum(s_all) AS total_events FROM user_logs GROUP BY userid ORDER BY total_events DESC NULLS FIRST, userid ASC NULLS LAST LIMIT 1
