WITH numbers AS (
  SELECT version, lead(version) OVER (ORDER BY version) AS following
  FROM (SELECT DISTINCT version FROM performance_versions)
), old AS (
  SELECT n.following, p.* FROM performance_versions p JOIN numbers n USING (version) WHERE n.following IS NOT NULL
), pairs AS (
  SELECT coalesce(n.version, o.following) AS version, coalesce(n.student_id, o.student_id) AS student_id,
         coalesce(n.course_id, o.course_id) AS course_id, n.version IS NOT NULL AS is_now, o.version IS NOT NULL AS was,
         n.total_events, n.total_course_views, n.total_quiz_views, n.total_module_views, n.total_submissions,
         n.avg_weekly_events, n.peak_activity_week, n.consistency_score, n.activity_category,
         n.total_events - o.total_events AS events_change,
         (n.total_events IS DISTINCT FROM o.total_events)::int
         + (n.total_course_views IS DISTINCT FROM o.total_course_views)::int
         + (n.total_quiz_views IS DISTINCT FROM o.total_quiz_views)::int
         + (n.total_module_views IS DISTINCT FROM o.total_module_views)::int
         + (n.total_submissions IS DISTINCT FROM o.total_submissions)::int
         + (n.avg_weekly_events IS DISTINCT FROM o.avg_weekly_events)::int
         + (n.peak_activity_week IS DISTINCT FROM o.peak_activity_week)::int
         + (n.consistency_score IS DISTINCT FROM o.consistency_score)::int
         + (n.activity_category IS DISTINCT FROM o.activity_category)::int AS differences
  FROM performance_versions n FULL JOIN old o
    ON n.version = o.following AND n.student_id = o.student_id AND n.course_id = o.course_id
)
SELECT version, student_id, course_id,
       CASE WHEN NOT was THEN 'added' WHEN NOT is_now THEN 'removed'
            WHEN differences > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       total_events, total_course_views, total_quiz_views, total_module_views, total_submissions,
       avg_weekly_events, peak_activity_week, consistency_score, activity_category, events_change,
       CASE WHEN was AND is_now THEN differences END AS changed_measures
FROM pairs
