WITH v AS (
  SELECT CASE name_osno WHEN 1 THEN 'Бюджет' ELSE 'Контракт' END AS osno_label, metric, value
  FROM (SELECT name_osno, 's_all_avg' AS metric, s_all_avg AS value FROM user_logs
        UNION ALL SELECT name_osno, 's_course_viewed_avg', s_course_viewed_avg FROM user_logs
        UNION ALL SELECT name_osno, 's_q_attempt_viewed_avg', s_q_attempt_viewed_avg FROM user_logs)
  WHERE name_osno IN (1, 2) AND value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY osno_label, metric ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY osno_label, metric) AS n FROM v
), p AS (
  SELECT osno_label, metric, n, q, least(greatest(n * q - 0.5, 0), n - 1) AS pos
  FROM (SELECT DISTINCT osno_label, metric, n FROM r), (VALUES (0.25), (0.5), (0.75)) t(q)
), qv0 AS (
  SELECT p.osno_label, p.metric, p.n, p.q, p.pos,
         max(CASE WHEN r.i = floor(p.pos) THEN r.value END) AS lo_v,
         max(CASE WHEN r.i = ceil(p.pos) THEN r.value END) AS hi_v
  FROM p JOIN r USING (osno_label, metric) GROUP BY p.osno_label, p.metric, p.n, p.q, p.pos
), qv AS (
  SELECT osno_label, metric, n, q, lo_v + (pos - floor(pos)) * (hi_v - lo_v) AS qval FROM qv0
), s AS (
  SELECT osno_label, metric, n,
         max(CASE WHEN q = 0.25 THEN qval END) AS q1, max(CASE WHEN q = 0.5 THEN qval END) AS median,
         max(CASE WHEN q = 0.75 THEN qval END) AS q3
  FROM qv GROUP BY ALL
), b AS (
  SELECT s.*, min(CASE WHEN v.value >= q1 - 1.5 * (q3 - q1) THEN v.value END) AS lower_whisker,
         max(CASE WHEN v.value <= q3 + 1.5 * (q3 - q1) THEN v.value END) AS upper_whisker
  FROM s JOIN v USING (osno_label, metric) GROUP BY ALL
)
SELECT osno_label, metric, n, q1, median, q3, lower_whisker, upper_whisker FROM b
