SELECT userid, courseid, num_week, CASE leveled WHEN 1 THEN 'бакалавриат' WHEN 2 THEN 'магистратура' WHEN 3 THEN 'специалитет' WHEN 4 THEN 'аспирантура' ELSE 'не определено' END AS education_level, CASE name_osno WHEN 1 THEN 'бюджет' WHEN 2 THEN 'контракт' ELSE 'не определено' END AS education_base,
  CASE name_osno WHEN 1 THEN 'Бюджет' WHEN 2 THEN 'Контракт' END AS osno_label,
  CASE kurs WHEN 1 THEN '1 курс (Бак/Спец)' WHEN 2 THEN '2 курс (Бак/Спец)' WHEN 3 THEN '3 курс (Бак/Спец)' WHEN 4 THEN '4 курс (Бак/Спец)' WHEN 5 THEN '5 курс (Спец)' WHEN 6 THEN '1 курс (Маг)' WHEN 7 THEN '2 курс (Маг)' ELSE CAST(kurs AS VARCHAR) || ' курс' END AS kurs_name, CASE namer_level WHEN 5 THEN 'Отличники' WHEN 4 THEN 'Хорошисты' WHEN 3 THEN 'Троечники' WHEN 2 THEN 'Двоечники' ELSE CAST(namer_level AS VARCHAR) END AS grade_name,
  replace(lower(regexp_replace(regexp_replace(name_vatt, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'ё', 'е') AS assessment
FROM user_logs
