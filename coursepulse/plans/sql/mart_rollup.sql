SELECT 3 - bit_count(GROUPING(department_name, education_level, education_base)) AS depth,
       department_name, education_level, education_base,
       count(DISTINCT student_id) AS students, count(*) AS enrolments, sum(total_events) AS total_events,
       avg(final_grade) AS mean_grade, count(*) FILTER (activity_category = 'низкая') AS low_activity
FROM performance_snapshot GROUP BY ROLLUP (department_name, education_level, education_base)
