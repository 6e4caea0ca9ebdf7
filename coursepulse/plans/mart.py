"""The student-by-course performance mart.

One row per enrolment (student, course). Every measure comes from a single
aggregation of the weekly logs grouped by enrolment - one scan and one
shuffle of the fact - followed by a broadcast department lookup and a
parallel quartile split over the enrolment rows.

A build (``build_mart``) computes everything from the logs. A refresh
(``refresh_mart``) keeps the stored rows' identity columns and audit time,
adds new enrolments, and overwrites measures only where logs match.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import labels
from coursepulse.functions.labels import case_label
from coursepulse.operators.ranking import position_ntile
from coursepulse.operators.relational import broadcast_if_small, first_in_order, reuse
from coursepulse.schemas import MART, MART_KEY, MART_NAMES, MART_TOTALS

AVG_TYPE = "decimal(10,2)"
SCORE_TYPE = "decimal(5,2)"
MEASURE_COLUMNS = ["education_level", "education_base", "total_events", "avg_weekly_events",
                   "total_course_views", "total_quiz_views", "total_module_views",
                   "total_submissions", "peak_activity_week"]


def run_timestamp(now: _dt.datetime | str | None = None) -> Column:
    """The run's start time as a ``timestamp_ntz`` literal (UTC wall clock)."""
    if now is None:
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    text = now if isinstance(now, str) else now.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def enrolment_key(logs: DataFrame) -> tuple[Column, Column]:
    """Student and course ids; a NULL part fails the job when evaluated."""
    def checked(c: str, name: str) -> Column:
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL {name} in user_logs"))) \
            .otherwise(F.col(c)).alias(name)
    return checked("userid", "student_id"), checked("courseid", "course_id")


def ratio(numerator: Column, denominator: Column, dtype: str) -> Column:
    """Exact decimal quotient rounded half up; division by zero raises."""
    return (numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")).cast(dtype)


def latest_codes() -> Column:
    """Aggregate: department, semester, year and grade of the latest week.

    A NULL week is the latest; ties go to the greatest codes, NULL greatest.
    """
    codes = ["depart", "num_sem", "kurs", "namer_level"]
    return first_in_order([(c, False, False) for c in ["num_week", *codes]], {c: c for c in codes})


def enrolment_measures(logs: DataFrame, strict: bool = True) -> DataFrame:
    """All per-enrolment measures in one aggregation of the logs.

    Repeated rows count each time. Columns unused by a caller are pruned
    from the aggregation by Catalyst. ``strict`` fails the job on a NULL
    student or course id; otherwise such rows are left out.
    """
    if strict:
        student, course = enrolment_key(logs)
    else:
        logs = logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
        student, course = F.col("userid").alias("student_id"), F.col("courseid").alias("course_id")
    level = case_label("leveled", labels.EDUCATION_LEVEL, labels.UNKNOWN)
    base = case_label("name_osno", labels.EDUCATION_BASE, labels.UNKNOWN)
    # Most events first (NULL most); ties to the earliest week, NULL weeks last.
    peak = first_in_order([("s_all", False, False), ("num_week", True, True)],
                          {"num_week": "num_week"})
    agg = logs.groupBy(student, course).agg(
        latest_codes().alias("_latest"),
        F.max(level).alias("education_level"),
        F.max(base).alias("education_base"),
        *[F.sum(src).alias(f"_{total}") for total, src in MART_TOTALS],
        F.size(F.collect_set("num_week")).alias("logged_weeks"),
        F.size(F.collect_set(F.when(F.col("s_all") > 0, F.col("num_week")))).alias("active_weeks"),
        peak.alias("_peak"),
    )
    total = F.col("_total_events").cast("int")
    return agg.select(
        "student_id", "course_id",
        F.col("_latest.depart").alias("department_id"),
        F.col("_latest.num_sem").alias("semester"),
        F.col("_latest.kurs").alias("course_year"),
        F.col("_latest.namer_level").alias("final_grade"),
        "education_level", "education_base",
        *[F.col(f"_{t}").cast("int").alias(t) for t, _ in MART_TOTALS],
        F.when(total.isNotNull(), ratio(total, F.col("logged_weeks"), AVG_TYPE))
        .alias("avg_weekly_events"),
        F.col("_peak.num_week").alias("peak_activity_week"),
        F.when(F.col("active_weeks") > 0,
               ratio(F.col("active_weeks"), F.col("logged_weeks"), SCORE_TYPE))
        .alias("consistency_score"),
        "logged_weeks", "active_weeks",
    )


def department_names(departments: DataFrame) -> DataFrame:
    """One row per department id: the greatest non-NULL name (NULL if none)."""
    return (departments.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max("name").alias("_dep_name")))


def with_department_name(rows: DataFrame, departments: DataFrame, keep: str | None = None) -> DataFrame:
    """Attach ``department_name`` by ``department_id``.

    Without ``keep`` an unknown id gives NULL; with it, an unknown id keeps
    the value of column ``keep``.
    """
    names = broadcast_if_small(department_names(departments).withColumn("_known", F.lit(True)))
    joined = rows.join(names, rows["department_id"] == names["id"], "left").drop("id")
    if keep is None:
        name = F.col("_dep_name")
    else:
        name = F.when(F.col("_known"), F.col("_dep_name")).otherwise(F.col(keep))
    return joined.withColumn("department_name", name).drop("_dep_name", "_known")


def with_activity_category(rows: DataFrame) -> DataFrame:
    """Quartile of ``total_events`` over all rows and its label.

    The rows are read twice (histogram and numbering), so they are kept.
    """
    q = position_ntile(reuse(rows), 4, "total_events", MART_KEY, out="quartile")
    return q.withColumn("activity_category",
                        case_label("quartile", labels.ACTIVITY_CATEGORY, None))


def mart_base(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(
        *MART_KEY, "department_id", "semester", "course_year", "final_grade")


def mart_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    base = enrolment_measures(logs).select(*MART_KEY, "department_id")
    return with_department_name(base, departments).select(
        *MART_KEY, "department_id", "department_name")


def mart_education(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(*MART_KEY, "education_level", "education_base")


def mart_totals(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(*MART_KEY, *[t for t, _ in MART_TOTALS])


def mart_weekly_average(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(*MART_KEY, "avg_weekly_events")


def mart_peak_week(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(*MART_KEY, "peak_activity_week")


def mart_consistency(logs: DataFrame) -> DataFrame:
    return enrolment_measures(logs).select(*MART_KEY, "consistency_score")


def mart_consistency_by_course(logs: DataFrame) -> DataFrame:
    """Active weeks over the weeks logged anywhere on the course.

    Course weeks are a set of at most the weeks of a year per course, merged
    partially on every task, so a course with a third of the rows is cheap.
    """
    enrol = enrolment_measures(logs).select(*MART_KEY, "active_weeks")
    course_weeks = (logs.where(F.col("courseid").isNotNull())
                    .groupBy(F.col("courseid").alias("course_id"))
                    .agg(F.size(F.collect_set("num_week")).alias("course_weeks")))
    joined = enrol.join(course_weeks, ["course_id"], "left")
    return joined.select(*MART_KEY, F.when(
        F.col("active_weeks") > 0,
        ratio(F.col("active_weeks"), F.col("course_weeks"), SCORE_TYPE)).alias("consistency_score"))


def mart_activity_category(logs: DataFrame) -> DataFrame:
    totals = enrolment_measures(logs).select(*MART_KEY, "total_events")
    return with_activity_category(totals).select(
        *MART_KEY, "total_events", "quartile", "activity_category")


def _ordered_mart(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MART.fields])


def build_mart(logs: DataFrame, departments: DataFrame,
               now: _dt.datetime | str | None = None) -> DataFrame:
    """The whole 19-column mart, rebuilt from the logs."""
    return finished_mart(enrolment_measures(logs), departments, now)


def finished_mart(measures: DataFrame, departments: DataFrame,
                  now: _dt.datetime | str | None = None) -> DataFrame:
    """Add department names, activity categories and the run time to per-enrolment measures."""
    named = with_department_name(measures, departments)
    categorized = with_activity_category(named)
    return _ordered_mart(categorized.withColumn("last_update", run_timestamp(now)))


def new_enrolments(snapshot: DataFrame, logs: DataFrame,
                   now: _dt.datetime | str | None = None) -> DataFrame:
    """Mart rows for log enrolments missing from ``snapshot``, identity columns only."""
    base = mart_base(logs)
    fresh = base.join(snapshot.select(*MART_KEY), MART_KEY, "left_anti")
    return fresh.withColumn("last_update", run_timestamp(now))


def insert_new_enrolments(snapshot: DataFrame, logs: DataFrame,
                          now: _dt.datetime | str | None = None) -> DataFrame:
    """The snapshot unchanged plus new enrolments with NULL measures."""
    added = new_enrolments(snapshot, logs, now)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in MART.fields
               if f.name not in added.columns]
    return _ordered_mart(snapshot).unionByName(_ordered_mart(added.select("*", *missing)))


def update_mart_measures(snapshot: DataFrame, logs: DataFrame) -> DataFrame:
    """Overwrite totals, weekly average and peak week where the logs hold the key.

    Log rows without a full key cannot match a stored row and are ignored.
    """
    fresh = enrolment_measures(logs, strict=False).select(
        *MART_KEY, *[t for t, _ in MART_TOTALS], "avg_weekly_events", "peak_activity_week",
        F.lit(True).alias("_matched"))
    cols = [t for t, _ in MART_TOTALS] + ["avg_weekly_events", "peak_activity_week"]
    s = snapshot.alias("s")
    joined = s.join(fresh.alias("f"), MART_KEY, "left")
    out = []
    for name in MART_NAMES:
        if name in MART_KEY:
            out.append(F.col(name))
        elif name in cols:
            out.append(F.when(F.col("f._matched"), F.col(f"f.{name}"))
                       .otherwise(F.col(f"s.{name}")).alias(name))
        else:
            out.append(F.col(f"s.{name}"))
    return _ordered_mart(joined.select(*out))


def refresh_mart(snapshot: DataFrame, logs: DataFrame, departments: DataFrame,
                 now: _dt.datetime | str | None = None) -> DataFrame:
    """Refresh a stored mart from current logs; rerunning changes nothing.

    Stored rows keep department id, semester, year, grade and audit time.
    New enrolments get them from the logs and the run time. Names follow the
    departments table where it knows the id. Measures follow the logs where
    the key has log rows (consistency only where it is defined). Quartiles
    are recomputed over all resulting rows. One full outer join on the key.
    """
    fresh = enrolment_measures(logs).withColumn("_in_logs", F.lit(True))
    stored = _ordered_mart(snapshot).withColumn("_in_snap", F.lit(True))
    j = stored.alias("s").join(fresh.alias("f"), MART_KEY, "full_outer")
    in_snap = F.col("s._in_snap").isNotNull()
    in_logs = F.col("f._in_logs").isNotNull()
    cols = [F.col(k) for k in MART_KEY]
    for name in ("department_id", "semester", "course_year", "final_grade"):
        cols.append(F.when(in_snap, F.col(f"s.{name}")).otherwise(F.col(f"f.{name}")).alias(name))
    cols.append(F.col("s.department_name").alias("department_name"))
    for name in MEASURE_COLUMNS:
        cols.append(F.when(in_logs, F.col(f"f.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
    cols.append(F.when(in_logs & F.col("f.consistency_score").isNotNull(),
                       F.col("f.consistency_score"))
                .otherwise(F.col("s.consistency_score")).alias("consistency_score"))
    cols.append(F.when(in_snap, F.col("s.last_update")).otherwise(run_timestamp(now))
                .alias("last_update"))
    merged = j.select(*cols)
    named = with_department_name(merged.withColumnRenamed("department_name", "_old_name"),
                                 departments, keep="_old_name").drop("_old_name")
    return _ordered_mart(with_activity_category(named))
