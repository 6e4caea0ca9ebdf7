"""Jobs that follow students, exports and the stored mart, against fixed values."""

import datetime as dt

from coursepulse import jobs, schemas
from coursepulse.plans import ingest, mart, tracking


def log_rows(spark, rows, columns="userid courseid num_week s_all namer_level"):
    names = columns.split()
    full = [tuple(dict(zip(names, r)).get(c) for c in schemas.USER_LOGS_NAMES) for r in rows]
    return spark.createDataFrame(full, schemas.USER_LOGS)


def test_gap_between_active_weeks(spark):
    rows = [(1, 5, w, s, 4) for w, s in [(6, 2), (7, 1), (7, 1), (9, 0), (11, 3), (12, 1)]]
    logs = log_rows(spark, rows + [(None, 5, 23, 9, 4), (2, 5, 3, None, 4)])
    assert [tuple(r) for r in tracking.activity_gaps(logs).collect()] == [(1, 5, 6, 12, 3, 11)]


def test_student_over_all_courses(spark):
    logs = log_rows(spark, [(1, 7, 1, 5, 3), (1, 7, 2, 5, 2), (1, 4, 2, 10, 5), (1, None, 9, 1, 5),
                            (1, 3, 1, None, None), (2, None, 1, None, 4)])
    got = {r.userid: tuple(r)[1:] for r in tracking.student_summary(logs).collect()}
    assert got == {1: (3, 21, 3, 3.5, 1, 4), 2: (0, None, 0, None, 0, None)}


def test_audit_lists_missing_gone_and_stale_enrolments(spark):
    old = log_rows(spark, [(1, 1, 1, 5, 3), (2, 1, 1, 5, 3), (3, 1, 1, 5, 3)])
    new = log_rows(spark, [(1, 1, 1, 5, 3), (2, 1, 1, 8, 3), (4, 1, 2, 6, 3), (None, 1, 1, 1, 1)])
    departments = spark.createDataFrame([], schemas.DEPARTMENTS)
    stored = mart.build_mart(old, departments)
    got = {r.student_id: tuple(r)[2:] for r in tracking.mart_audit(stored, new).collect()}
    assert got == {2: ("stale", 5, 8, 1), 3: ("gone", 5, None, None), 4: ("missing", None, 6, None)}
    refreshed = mart.refresh_mart(stored, new.dropna(subset=["userid"]), departments)
    assert [r.problem for r in tracking.mart_audit(refreshed, new).collect()] == ["gone"]


def test_last_received_record_wins(spark):
    def line(user, week, events):
        return f"1,{user},{week},{events}," + ",".join([""] * 18)
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("b.csv", 1, line(1, 1, 10), late), ("c.csv", 1, line(1, 1, 20), early),
            ("a.csv", 1, line(1, 1, 30), late), ("b.csv", 2, line(1, 1, ""), late),
            ("b.csv", 3, line("", 1, 7), late), ("bad.csv", 1, "1,2", late)]
    lines = spark.createDataFrame(rows, schemas.EXPORT_LINES)
    got = [(r.userid, r.num_week, r.s_all, r.file_name, r.line_no) for r in ingest.latest_export_rows(lines).collect()]
    assert got == [(1, 1, None, "b.csv", 2)]


def test_refresh_from_exports_keeps_every_stored_enrolment(spark, sf001):
    rows = {(r.student_id, r.course_id) for r in jobs.refresh_mart_from_exports(spark, sf001).collect()}
    current = jobs.latest_export_rows(spark, sf001).select("userid", "courseid").distinct().collect()
    stored = spark.read.parquet(f"{sf001}/performance_snapshot.parquet").select("student_id", "course_id").collect()
    assert rows == {tuple(r) for r in current} | {tuple(r) for r in stored}


def test_legacy_repair_keeps_every_value(spark, sf001):
    rows = jobs.legacy_type_profile(spark, sf001).collect()
    assert len(rows) == 22 and all(r.non_null_before == r.non_null_after for r in rows)
    assert [r.type_after for r in sorted(rows)] == [kind for _, kind in schemas.USER_LOGS_COLUMNS]


def test_grade_model_reports_each_grade(spark, sf001):
    rows = sorted(jobs.grade_model_quality(spark, sf001).collect())
    assert [r.grade for r in rows] == [2, 3, 4, 5]
    held = sum(r.held_out for r in rows)
    assert abs(held / sum(r.graded for r in rows) - 0.2) < 0.05
    assert {r.accuracy for r in rows} == {sum(r.correct for r in rows) / held}
    assert {r.majority_share for r in rows} == {max(r.held_out for r in rows) / held}
