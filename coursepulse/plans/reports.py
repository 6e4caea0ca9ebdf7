"""Reports over the weekly logs and the department dimension.

Department reports join logs to departments on ``depart = id``. An id held
by several department rows yields one joined row per name, and names are
compared exactly. Top-one answers break ties deterministically: the
smallest key wins, NULL keys last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import labels
from coursepulse.functions.labels import case_label
from coursepulse.operators.relational import (filter_by_scalar, first_in_order,
                                              join_dimension, top_k, union_all)
from coursepulse.plans.mart import enrolment_measures


def joined_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Log rows with their department name; unmatched or NULL codes drop out."""
    return join_dimension(logs, departments.select("id", "name"), "depart", "id", "inner")


def logs_with_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    return joined_departments(logs.select("userid", "courseid", "depart"), departments) \
        .select("userid", "courseid", "name")


def department_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("depart").alias("departments"))


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    j = joined_departments(logs.select("courseid", "depart"), departments)
    return (j.groupBy("name").agg(F.count_distinct("courseid").alias("course_sum"))
            .orderBy(F.col("course_sum").desc(), F.col("name").asc_nulls_last()))


def shared_course_count(logs: DataFrame) -> DataFrame:
    """Courses whose rows carry more than one department code.

    A set of codes per course stays small (codes come from the department
    list) and is merged on every task, so a hot course costs nothing extra.
    """
    per_course = logs.groupBy("courseid").agg(F.size(F.collect_set("depart")).alias("_codes"))
    return per_course.agg(F.count(F.when(F.col("_codes") > 1, 1)).cast("long")
                          .alias("shared_courses"))


def shared_course_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    j = joined_departments(logs.select("courseid", "depart"), departments)
    per_course = j.groupBy("courseid").agg(F.collect_set("name").alias("_names"))
    return per_course.where(F.size("_names") > 1).select(
        "courseid", F.size("_names").cast("long").alias("dep_count"),
        F.array_join(F.sort_array("_names"), ", ").alias("departments"))


def most_shared_course(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """One row at most: the course shared by the most department names."""
    shared = shared_course_departments(logs, departments)
    return top_k(shared, [F.col("dep_count").desc(), F.col("courseid").asc_nulls_last()], 1)


def _mean_grade_of(logs: DataFrame, column: str, chosen: DataFrame, value: str) -> DataFrame:
    rows = filter_by_scalar(logs.select(column, "namer_level"), column, chosen, value)
    return rows.agg(F.avg("namer_level").alias("avg_grade"))


def most_shared_course_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean grade over all weekly rows of the most shared course (one row)."""
    return _mean_grade_of(logs, "courseid", most_shared_course(logs, departments), "courseid")


def students_per_grade(logs: DataFrame) -> DataFrame:
    return logs.groupBy(F.col("namer_level").alias("grade")).agg(
        F.count_distinct("userid").alias("students"))


def course_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("courseid").alias("courses"))


def student_totals(logs: DataFrame) -> DataFrame:
    return logs.groupBy("userid").agg(F.sum("s_all").alias("total_events"))


def most_active_student(logs: DataFrame) -> DataFrame:
    """Greatest total events (NULL greatest), ties to the smallest id."""
    return top_k(student_totals(logs),
                 [F.col("total_events").desc_nulls_first(), F.col("userid").asc_nulls_last()], 1)


def most_active_student_grade(logs: DataFrame) -> DataFrame:
    return _mean_grade_of(logs, "userid", most_active_student(logs), "userid")


def weekly_mean_activity(logs: DataFrame) -> DataFrame:
    return logs.groupBy("num_week").agg(F.avg("s_all").alias("avg_s_all"))


def _students_per_name(logs: DataFrame, departments: DataFrame, grade: int) -> DataFrame:
    rows = logs.where(F.col("namer_level") == grade).select("userid", "depart")
    j = joined_departments(rows, departments)
    return j.groupBy("name").agg(F.count_distinct("userid").alias("student_count"))


def _top_name(counts: DataFrame) -> DataFrame:
    return top_k(counts, [F.col("student_count").desc(), F.col("name").asc_nulls_last()], 1)


def top_department_by_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per extreme grade (5 and 2), the name with the most distinct students.

    One aggregation for both grades; a rank window over the per-name counts
    (a few dozen rows per grade) keeps the first.
    """
    rows = logs.where(F.col("namer_level").isin(5, 2)).select("userid", "depart", "namer_level")
    j = joined_departments(rows, departments)
    counts = j.groupBy("namer_level", "name").agg(
        F.count_distinct("userid").alias("student_count"))
    w = Window.partitionBy("namer_level").orderBy(F.col("student_count").desc(),
                                                  F.col("name").asc_nulls_last())
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.select(case_label("namer_level", {5: labels.GRADE_GROUPS[5],
                                                 2: labels.GRADE_GROUPS[2]}, None)
                      .alias("category"), "name", "student_count")


def grade_extremes_union(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """The same answer as two separate top-one results stacked together."""
    branches = []
    for grade in (5, 2):
        top = _top_name(_students_per_name(logs, departments, grade))
        branches.append(top.select(F.lit(labels.GRADE_GROUPS[grade]).alias("category"),
                                   "name", "student_count"))
    return union_all(*branches)


def most_failing_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    return _top_name(_students_per_name(logs, departments, 2)).select("student_count", "name")


def weekly_activity_by_funding(logs: DataFrame) -> DataFrame:
    """Three means per raw funding code and week, labelled afterwards."""
    agg = logs.groupBy("name_osno", "num_week").agg(
        F.avg("s_all").alias("avg_s_all"),
        F.avg("s_course_viewed").alias("avg_s_course_viewed"),
        F.avg("s_q_attempt_viewed").alias("avg_s_q_attempt_viewed"))
    return agg.select(
        case_label("name_osno", labels.FUNDING_REPORT, labels.FUNDING_REPORT_UNKNOWN)
        .alias("name_osno"), "num_week", "avg_s_all", "avg_s_course_viewed",
        "avg_s_q_attempt_viewed")


def peak_week(logs: DataFrame) -> DataFrame:
    """Week with the highest mean events (NULL mean highest), ties to the earliest."""
    return top_k(weekly_mean_activity(logs),
                 [F.col("avg_s_all").desc_nulls_first(), F.col("num_week").asc_nulls_last()],
                 1).select("num_week")


def peak_week_by_funding(logs: DataFrame) -> DataFrame:
    by_funding = weekly_activity_by_funding(logs)
    rows = filter_by_scalar(by_funding, "num_week", peak_week(logs), "num_week")
    return rows.orderBy("name_osno")


def preview_rows(logs: DataFrame, n: int = 10) -> DataFrame:
    return logs.limit(n)


def top_courses_by_events(logs: DataFrame, k: int = 10) -> DataFrame:
    totals = logs.groupBy("courseid").agg(F.sum("s_all").alias("total_events"))
    top = top_k(totals, [F.col("total_events").desc_nulls_first(),
                         F.col("courseid").asc_nulls_last()], k)
    w = Window.orderBy(F.col("total_events").desc_nulls_first(), F.col("courseid").asc_nulls_last())
    return top.select("courseid", "total_events", F.row_number().over(w).cast("int").alias("rank"))


def enrolment_weeks(logs: DataFrame) -> DataFrame:
    """Per enrolment: first and last week and logged, active, idle, missing weeks."""
    agg = logs.groupBy("userid", "courseid").agg(
        F.min("num_week").alias("first_week"), F.max("num_week").alias("last_week"),
        F.size(F.collect_set("num_week")).cast("long").alias("logged_weeks"),
        F.size(F.collect_set(F.when(F.col("s_all") > 0, F.col("num_week")))).cast("long")
        .alias("active_weeks"))
    span = F.col("last_week").cast("long") - F.col("first_week") + 1
    return agg.select(
        "userid", "courseid", "first_week", "last_week", "logged_weeks", "active_weeks",
        (F.col("logged_weeks") - F.col("active_weeks")).alias("idle_weeks"),
        F.coalesce(span - F.col("logged_weeks"), F.lit(0)).cast("long").alias("missing_weeks"))


def inactive_enrolments(logs: DataFrame) -> DataFrame:
    agg = logs.groupBy("userid", "courseid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("num_week")).cast("long").alias("logged_weeks"),
        F.max(F.when(F.col("s_all") > 0, 1)).alias("_active"))
    return agg.where(F.col("_active").isNull()).select("userid", "courseid", "rows",
                                                        "logged_weeks")


def course_summary(logs: DataFrame) -> DataFrame:
    """Per course: students, rows, department codes, weeks, events, mean grade.

    Codes and weeks are small sets merged on every task; students and the
    mean grade come from the per-enrolment aggregate, so each enrolment's
    latest-week grade counts once.
    """
    courses = logs.where(F.col("courseid").isNotNull())
    per_course = courses.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("depart")).cast("long").alias("departments"),
        F.size(F.collect_set("num_week")).cast("long").alias("weeks"),
        F.sum("s_all").alias("total_events"))
    latest = first_in_order(
        [("num_week", False, False), ("depart", False, False), ("num_sem", False, False),
         ("kurs", False, False), ("namer_level", False, False)], {"grade": "namer_level"})
    enrol = (courses.where(F.col("userid").isNotNull())
             .groupBy("courseid", "userid").agg(latest.grade.alias("grade")))
    per_enrol = enrol.groupBy("courseid").agg(F.count(F.lit(1)).alias("students"),
                                              F.avg("grade").alias("mean_grade"))
    return per_course.join(per_enrol, ["courseid"], "left").select(
        "courseid", F.coalesce(F.col("students"), F.lit(0)).cast("long").alias("students"),
        "rows", "departments", "weeks", "total_events", "mean_grade")


def department_summary(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per name: courses, students, enrolments and events over joined rows.

    Rows are first reduced per (name, course, student), then counted.
    """
    j = joined_departments(logs.select("courseid", "userid", "s_all", "depart"), departments)
    pairs = j.groupBy("name", "courseid", "userid").agg(F.sum("s_all").alias("_events"))
    return pairs.groupBy("name").agg(
        F.count_distinct("courseid").alias("courses"),
        F.count_distinct("userid").alias("students"),
        F.count(F.when(F.col("courseid").isNotNull() & F.col("userid").isNotNull(), 1))
        .cast("long").alias("enrolments"),
        F.sum("_events").alias("total_events"))


def department_changes(logs: DataFrame) -> DataFrame:
    """Enrolments whose department code changes, with the first and last code."""
    both = F.col("num_week").isNotNull() & F.col("depart").isNotNull()
    pair = F.when(both, F.struct(F.col("num_week").alias("w"), F.col("depart").alias("d")))
    agg = logs.groupBy("userid", "courseid").agg(
        F.size(F.collect_set("depart")).cast("long").alias("departments_seen"),
        F.min(pair).alias("_first"), F.max(pair).alias("_last"))
    return agg.where(F.col("departments_seen") > 1).select(
        "userid", "courseid", "departments_seen", F.col("_first.d").alias("first_depart"),
        F.col("_last.d").alias("last_depart"))


def students_per_department_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    j = joined_departments(logs.select("userid", "namer_level", "depart"), departments)
    return j.groupBy("name", F.col("namer_level").alias("grade")).agg(
        F.count_distinct("userid").alias("students"))


def weekly_activity_by_level(logs: DataFrame) -> DataFrame:
    rows = logs.where(F.col("num_week").isNotNull() & F.col("leveled").isNotNull())
    agg = rows.groupBy("num_week", "leveled").agg(
        F.avg("s_all").alias("avg_s_all"), F.avg("s_course_viewed").alias("avg_s_course_viewed"),
        F.avg("s_q_attempt_viewed").alias("avg_s_q_attempt_viewed"),
        F.avg("s_a_submission_status_viewed").alias("avg_s_submission"))
    return agg.select("num_week", "leveled",
                      case_label("leveled", labels.EDUCATION_LEVEL, labels.UNKNOWN)
                      .alias("level_label"),
                      "avg_s_all", "avg_s_course_viewed", "avg_s_q_attempt_viewed",
                      "avg_s_submission")


def weekly_activity_by_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    rows = logs.where(F.col("num_week").isNotNull()).select("num_week", "userid", "s_all",
                                                            "depart")
    j = joined_departments(rows, departments)
    return j.groupBy("num_week", "name").agg(
        F.avg("s_all").alias("avg_s_all"),
        F.count_distinct(F.when(F.col("s_all") > 0, F.col("userid"))).alias("active_students"))


def term_activity_comparison(spring: DataFrame, autumn: DataFrame) -> DataFrame:
    """Per course in both terms: students and mean events per weekly row."""
    def per_course(df: DataFrame, term: str) -> DataFrame:
        return (df.where(F.col("courseid").isNotNull()).groupBy("courseid")
                .agg(F.count_distinct("userid").alias(f"{term}_students"),
                     F.avg("s_all").alias(f"{term}_avg_s_all")))
    j = per_course(autumn, "autumn").join(per_course(spring, "spring"), ["courseid"], "inner")
    return j.select("courseid", "autumn_students", "spring_students", "autumn_avg_s_all",
                    "spring_avg_s_all",
                    (F.col("spring_avg_s_all") - F.col("autumn_avg_s_all")).alias("change"))


def decode_log_labels(logs: DataFrame) -> DataFrame:
    from coursepulse.functions.labels import label_or_code, map_label, normalized_text
    return logs.select(
        "userid", "courseid", "num_week",
        case_label("leveled", labels.EDUCATION_LEVEL, labels.UNKNOWN).alias("education_level"),
        case_label("name_osno", labels.EDUCATION_BASE, labels.UNKNOWN).alias("education_base"),
        map_label("name_osno", labels.FUNDING_CHART).alias("osno_label"),
        label_or_code("kurs", labels.YEAR_OF_STUDY, labels.YEAR_SUFFIX).alias("kurs_name"),
        label_or_code("namer_level", labels.GRADE_GROUPS).alias("grade_name"),
        normalized_text("name_vatt").alias("assessment"))


def enrolment_profile(logs: DataFrame) -> DataFrame:
    """The mart measures per enrolment without the stored-table columns."""
    return enrolment_measures(logs)
