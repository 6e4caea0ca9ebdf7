SELECT courseid, total_events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT courseid, sum(s_all) AS total_events,
         row_number() OVER (ORDER BY sum(s_all) DESC NULLS FIRST, courseid ASC NULLS LAST) AS rank
  FROM user_logs GROUP BY courseid) WHERE rank <= 10
