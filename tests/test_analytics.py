"""Approximate aggregates, statistical tests and models."""

import pytest
from pyspark.sql import functions as F

from coursepulse.plans import analytics, charts
from coursepulse.sources.tables import PortalTables


def test_approximate_counts_within_five_percent(spark, sf001):
    t = PortalTables(spark, sf001)
    exact = dict(charts.students_per_department(t.user_logs, t.departments).collect())
    approx = dict(charts.approx_students_per_department(t.user_logs, t.departments).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    exact_c = dict(t.user_logs.where(F.col("courseid").isNotNull()).groupBy("courseid")
                   .agg(F.count_distinct("userid")).collect())
    approx_c = dict(charts.approx_students_per_course(t.user_logs).collect())
    assert set(exact_c) == set(approx_c)
    assert all(abs(approx_c[k] - v) <= 0.05 * v for k, v in exact_c.items())


def test_approximate_box_stats_rank_error(spark, sf001):
    logs = PortalTables(spark, sf001).user_logs
    values = charts.funding_values(logs)
    approx = {(r["osno_label"], r["metric"]): r for r in
              charts.approx_activity_box_stats(logs).collect()}
    exact = {(r["osno_label"], r["metric"]): r for r in charts.activity_box_stats(logs).collect()}
    assert set(approx) == set(exact)
    for key, a in approx.items():
        assert a["n"] == exact[key]["n"]
        group = sorted(r["value"] for r in values.where(
            (F.col("osno_label") == key[0]) & (F.col("metric") == key[1])).collect())
        n = len(group)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            pos = n * p - 0.5
            below = sum(1 for v in group if v < a[name])
            upto = sum(1 for v in group if v <= a[name])
            assert below - 0.01 * n - 1 <= pos <= upto + 0.01 * n


def test_funding_test_and_correlations_run(spark, sf001):
    t = PortalTables(spark, sf001)
    rows = analytics.funding_activity_test(t.user_logs).collect()
    assert {r["metric"] for r in rows} == set(charts.BOX_METRICS)
    assert all(0 <= r["p_value"] <= 1 for r in rows)
    rho = analytics.grade_activity_correlation(t.user_logs).first()
    assert rho["n"] > 0 and -1 <= rho["spearman_rho"] <= 1
    r = analytics.department_size_grade_correlation(t.user_logs, t.departments).first()
    assert r["n"] > 1


def test_grade_model_beats_majority_on_held_out(spark, sf001):
    logs = PortalTables(spark, sf001).user_logs
    quality = analytics.grade_model_quality(logs).first()
    assert quality["accuracy"] > quality["majority_share"]
    out = analytics.grade_from_activity(logs)
    assert out.where(~F.col("predicted_grade").between(2, 5)).count() == 0
    assert out.count() == analytics.enrolment_features(logs).count()


def test_clusters_cover_every_enrolment(spark, sf001):
    logs = PortalTables(spark, sf001).user_logs
    out = analytics.activity_clusters(logs, k=4)
    assert out.count() == logs.select("userid", "courseid").distinct().count()
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
