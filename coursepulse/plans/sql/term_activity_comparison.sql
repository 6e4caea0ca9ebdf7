WITH a AS (SELECT courseid, count(DISTINCT userid) AS autumn_students, avg(s_all) AS autumn_avg_s_all
             FROM user_logs_legacy WHERE courseid IS NOT NULL GROUP BY courseid),
     s AS (SELECT courseid, count(DISTINCT userid) AS spring_students, avg(s_all) AS spring_avg_s_all
             FROM user_logs WHERE courseid IS NOT NULL GROUP BY courseid)
SELECT courseid, autumn_students, spring_students, autumn_avg_s_all, spring_avg_s_all,
       spring_avg_s_all - autumn_avg_s_all AS change FROM a JOIN s USING (courseid)
