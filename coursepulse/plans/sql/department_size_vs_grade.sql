WITH j AS (SELECT l.userid, l.courseid, l.num_week, l.depart, l.namer_level, d.name
           FROM user_logs l LEFT JOIN departments d ON l.depart = d.id),
k AS (SELECT userid, courseid,
        arg_min(struct_pack(n := name, g := namer_level),
                struct_pack(a := num_week IS NULL, b := num_week, c := depart IS NULL, e := depart,
                            f := namer_level IS NULL, g := namer_level, h := name IS NULL, i := name)) AS kept
      FROM j GROUP BY userid, courseid)
SELECT kept.n AS name, count(DISTINCT userid) AS num_students, avg(kept.g) AS avg_grade
FROM k WHERE kept.n IS NOT NULL GROUP BY kept.n
