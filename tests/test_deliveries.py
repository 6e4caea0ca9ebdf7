"""Delivery reports and early warnings, against fixed values and plain recomputation."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from coursepulse import jobs, schemas
from coursepulse.plans import deliveries, ingest
from coursepulse.plans.early_warning import failure_risks


def line(user, week, events):
    return f"1,{user},{week},{events}," + ",".join([""] * 18)


def test_totals_follow_late_and_corrected_records(spark):
    def day(n):
        return dt.datetime(2024, 3, n, 12)
    rows = [("a.csv", 1, line(1, 6, 10), day(1)), ("a.csv", 2, line(2, 6, ""), day(1)), ("b.csv", 1, line(1, 6, 4), day(3)),
            ("b.csv", 2, line(3, 7, ""), day(3)), ("c.csv", 1, line(1, 6, 4), day(5)), ("c.csv", 2, line(2, 6, 1), day(5)),
            ("c.csv", 3, line("", 6, 9), day(5)), ("bad.csv", 1, "1,2", day(9)), ("old.csv", 1, line(1, 6, 99), day(1) - dt.timedelta(hours=1))]
    # Line 1 of a file is its header.
    rows = [(name, number + 1, text, at) for name, number, text, at in rows]
    got = sorted(tuple(r) for r in deliveries.weekly_totals_as_reported(spark.createDataFrame(rows, schemas.EXPORT_LINES)).collect())
    days = [day(n).date() for n in (1, 3, 5)]
    assert got == [(days[0], 6, 2, 10), (days[1], 6, 2, 4), (days[1], 7, 1, None), (days[2], 6, 2, 5), (days[2], 7, 1, None)]


def test_totals_equal_the_records_of_each_day(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/user_logs_csv.parquet")
    got = defaultdict(dict)
    for r in jobs.weekly_totals_as_reported(spark, sf001).collect():
        got[r.as_of][r.num_week] = (r.enrolments, r.total_events)
    last = ingest.latest_export_rows(lines).groupBy("num_week").agg(F.count("*"), F.sum("s_all")).collect()
    assert got[max(got)] == {r[0]: (r[1], r[2]) for r in last} and len(got) > 1


def test_audit_of_loaded_logs(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/user_logs_csv.parquet")
    current = ingest.latest_export_rows(lines).select(*schemas.USER_LOGS_NAMES)
    assert deliveries.log_audit(current, lines).count() == 0
    one = current.orderBy(*ingest.RECORD_KEY).limit(1)
    rest = current.join(one.select(*ingest.RECORD_KEY), ingest.RECORD_KEY, "left_anti").select(*current.columns)
    changed = one.withColumn("name_vatt", F.lit("other"))
    extra = one.withColumn("num_week", F.lit(99))
    got = deliveries.log_audit(rest.unionByName(changed).unionByName(changed).unionByName(extra), lines).collect()
    assert sorted((r.problem, r.log_rows, r.file_name is None) for r in got) == [("differs", 2, False), ("not_exported", 1, True)]
    assert [r.problem for r in deliveries.log_audit(rest, lines).collect()] == ["not_loaded"]


def test_audit_sorts_no_rows_to_count_them(spark, sf001):
    plan = jobs.log_audit(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Only the export records are reduced by sorting, before and after their shuffle.
    assert plan.count("SortAggregate") == 2


def test_held_out_failures_are_told_from_passes(spark, data_root):
    quality = sorted(jobs.early_warning_quality(spark, f"{data_root}/sf0.1").collect())
    assert quality[-1].failing > 20 and quality[-1].told_apart > 0.6


def test_risks_use_no_later_week(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/user_logs.parquet")
    risks = failure_risks(logs).where("held_out")
    # Later weeks and grades of held-out enrolments change; what was learnt and earlier risks do not.
    held = F.pmod(F.xxhash64("userid", "courseid"), F.lit(5)) == 0
    altered = logs.withColumn("s_all", F.when(held & (F.col("num_week") > 12), 999).otherwise(F.col("s_all"))).withColumn(
        "namer_level", F.when(held, 2).otherwise(F.col("namer_level")))
    columns = ["userid", "courseid", "num_week", "failure_risk"]
    before, after = (r.where("num_week <= 12").select(*columns) for r in (risks, failure_risks(altered).where("held_out")))
    assert before.count() > 0 and before.exceptAll(after).count() == 0
