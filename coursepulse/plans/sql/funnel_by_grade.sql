WITH g AS (
  SELECT CASE namer_level WHEN 5 THEN 'Отличники' WHEN 4 THEN 'Хорошисты' WHEN 3 THEN 'Троечники' WHEN 2 THEN 'Двоечники' END AS label,
         avg(s_course_viewed) AS v1, avg(s_q_attempt_viewed) AS v2,
         avg(s_a_submission_status_viewed) AS v3
  FROM user_logs WHERE namer_level IN (5, 4, 3, 2) GROUP BY 1
)
SELECT label, stage_no, stage, value, CASE WHEN v1 <> 0 THEN 100.0 * value / v1 END AS pct_initial
FROM (SELECT label, v1, 1 AS stage_no, 'Просмотры курса' AS stage, v1 AS value FROM g
      UNION ALL SELECT label, v1, 2, 'Просмотры тестов', v2 FROM g
      UNION ALL SELECT label, v1, 3, 'Отправка заданий', v3 FROM g)
