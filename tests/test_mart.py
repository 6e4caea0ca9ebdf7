"""The performance mart: edge cases, invariants and refresh behaviour."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.plans import mart
from coursepulse.sources import snapshots
from coursepulse.sources.tables import PortalTables

NOW = "2024-07-01 02:00:00"


def _logs(spark, rows):
    cols = ["userid", "courseid", "num_week", "s_all", "depart", "namer_level", "leveled",
            "name_osno", "num_sem", "kurs"]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(n) for n in schemas.USER_LOGS_NAMES))
    return spark.createDataFrame(full, schemas.USER_LOGS)


@pytest.fixture
def deps(spark):
    # Made-up department names; id 17 has two names, id 44 none.
    return spark.createDataFrame([(7, "АБВ"), (17, "МСи"), (17, "МСииТ"), (44, None)],
                                 schemas.DEPARTMENTS)


def test_edge_cases(spark, deps):
    logs = _logs(spark, [
        # latest week NULL wins; ties on week go to the greatest codes
        (1, 10, 6, 5, 7, 3, 1, 1, 2, 1),
        (1, 10, None, 0, 17, 4, 9, 2, 2, 1),
        (1, 10, 8, 5, 7, 5, 1, 1, 2, 1),
        (1, 10, 8, 5, 7, 5, 1, 1, 2, 1),  # exact repeat counts twice
        # never active: NULL consistency, average 0
        (2, 10, 6, 0, 44, None, 2, 1, 1, 1),
        (2, 10, 7, 0, 44, None, 2, 1, 1, 1),
        # unknown department and 1/8 rounding
        (3, 11, 1, 1, 99, 2, 3, 3, 1, 1),
        *[(3, 11, w, 0, 99, 2, 3, 3, 1, 1) for w in range(2, 9)],
    ])
    got = {(r["student_id"], r["course_id"]): r for r in mart.build_mart(logs, deps, NOW).collect()}
    a = got[(1, 10)]
    assert (a["department_id"], a["final_grade"]) == (17, 4)
    assert a["department_name"] == "МСииТ"
    assert a["education_level"] == "не определено" and a["education_base"] == "контракт"
    assert a["total_events"] == 15
    assert a["avg_weekly_events"] == Decimal("7.50")  # 15 over weeks 6 and 8
    assert a["peak_activity_week"] == 6
    assert a["consistency_score"] == Decimal("1.00")
    b = got[(2, 10)]
    assert b["consistency_score"] is None and b["avg_weekly_events"] == Decimal("0.00")
    assert b["department_name"] is None
    c = got[(3, 11)]
    assert c["avg_weekly_events"] == Decimal("0.13") and c["department_name"] is None
    assert c["consistency_score"] == Decimal("0.13")
    assert all(r["last_update"] == dt.datetime(2024, 7, 1, 2, 0) for r in got.values())
    cats = sorted((r["total_events"], r["activity_category"]) for r in got.values())
    assert [c for _, c in cats] == ["низкая", "средняя", "средняя"]


def test_null_key_and_overflow_fail(spark, deps):
    with pytest.raises(Exception, match="NULL"):
        mart.build_mart(_logs(spark, [(None, 1, 1, 1, 7, 2, 1, 1, 1, 1)]), deps, NOW).collect()
    big = _logs(spark, [(1, 1, w, 2_000_000_000, 7, 2, 1, 1, 1, 1) for w in (1, 2)])
    with pytest.raises(Exception):
        mart.build_mart(big, deps, NOW).collect()


def test_invariants(spark, sf001):
    t = PortalTables(spark, sf001)
    m = mart.build_mart(t.user_logs, t.departments, NOW)
    assert m.count() == m.select(*schemas.MART_KEY).distinct().count()
    totals = m.agg(*[F.sum(c).alias(c) for c, _ in schemas.MART_TOTALS]).first()
    logs = t.user_logs.agg(*[F.sum(s).alias(c) for c, s in schemas.MART_TOTALS]).first()
    assert totals.asDict() == logs.asDict()
    sizes = dict(m.groupBy("activity_category").count().collect())
    n = m.count()
    assert sizes["низкая"] in (n // 4, n // 4 + 1) and sizes["высокая"] in (n // 4, n // 4 + 1)
    assert [f.name for f in m.schema.fields] == schemas.MART_NAMES


def test_repartitioning_changes_nothing(spark, sf001):
    t = PortalTables(spark, sf001)
    a = mart.build_mart(t.user_logs, t.departments, NOW)
    b = mart.build_mart(t.user_logs.repartition(13, "num_week"), t.departments, NOW)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_keeps_identity_and_is_idempotent(spark, sf001):
    t = PortalTables(spark, sf001)
    first = mart.refresh_mart(t.performance_snapshot, t.user_logs, t.departments, NOW)
    first.persist()
    snap = {(r["student_id"], r["course_id"]): r for r in t.performance_snapshot.collect()}
    rows = {(r["student_id"], r["course_id"]): r for r in first.collect()}
    logs_keys = {(r[0], r[1]) for r in t.user_logs.select("userid", "courseid").distinct().collect()}
    assert set(rows) == set(snap) | logs_keys
    for k, r in rows.items():
        if k in snap:
            for c in ("department_id", "semester", "course_year", "final_grade", "last_update"):
                assert r[c] == snap[k][c]
        else:
            assert r["last_update"] == dt.datetime(2024, 7, 1, 2, 0)
        if k in snap and k not in logs_keys:
            assert r["total_events"] == snap[k]["total_events"]
    second = mart.refresh_mart(first, t.user_logs, t.departments, "2024-07-02 02:00:00")
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_insert_and_update(spark, sf001):
    t = PortalTables(spark, sf001)
    ins = mart.insert_new_enrolments(t.performance_snapshot, t.user_logs, NOW)
    snap_n = t.performance_snapshot.count()
    new = ins.where(F.col("last_update") == F.lit(NOW).cast("timestamp_ntz"))
    assert ins.count() == snap_n + new.count()
    assert new.where(F.col("total_events").isNotNull()).count() == 0
    upd = mart.update_mart_measures(t.performance_snapshot, t.user_logs)
    assert upd.count() == snap_n


def test_published_snapshot_is_versioned(spark, sf001, tmp_path):
    t = PortalTables(spark, sf001)
    root = str(tmp_path / "mart")
    m = mart.build_mart(t.user_logs, t.departments, NOW)
    first = snapshots.publish_mart(m, root)
    second = snapshots.publish_mart(m, root)
    assert first.endswith("v=1") and second.endswith("v=2")
    assert snapshots.read_latest(spark, root).count() == m.count()
