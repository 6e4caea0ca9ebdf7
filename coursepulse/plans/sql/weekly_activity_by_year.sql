SELECT num_week, kurs, avg(s_all) AS s_all, CASE kurs WHEN 1 THEN '1 курс (Бак/Спец)' WHEN 2 THEN '2 курс (Бак/Спец)' WHEN 3 THEN '3 курс (Бак/Спец)' WHEN 4 THEN '4 курс (Бак/Спец)' WHEN 5 THEN '5 курс (Спец)' WHEN 6 THEN '1 курс (Маг)' WHEN 7 THEN '2 курс (Маг)' ELSE CAST(kurs AS VARCHAR) || ' курс' END AS kurs_name FROM user_logs WHERE num_week IS NOT NULL AND kurs IS NOT NULL GROUP BY num_week, kurs
