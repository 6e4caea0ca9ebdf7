SELECT num_week, namer_level, avg(s_all) AS s_all, CASE namer_level WHEN 5 THEN 'Отличники' WHEN 4 THEN 'Хорошисты' WHEN 3 THEN 'Троечники' WHEN 2 THEN 'Двоечники' ELSE CAST(namer_level AS VARCHAR) END AS grade_name FROM user_logs WHERE num_week IS NOT NULL AND namer_level IS NOT NULL GROUP BY num_week, namer_level
