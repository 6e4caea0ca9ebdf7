SELECT num_sem, num_week, kurs, s_all,
  sum(s_all) OVER (PARTITION BY num_sem, num_week ORDER BY kurs) AS stack_top
FROM (SELECT num_sem, num_week, kurs, coalesce(sum(s_all), 0) AS s_all FROM user_logs
      WHERE num_sem IS NOT NULL AND num_week IS NOT NULL AND kurs IS NOT NULL GROUP BY ALL)
