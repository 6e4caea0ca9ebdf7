"""Datasets behind the activity charts.

Each function returns the rows a chart draws, aggregated in Spark; only
those few rows ever need to leave the cluster. Chart groupings leave rows
with a NULL grouping value out, as a plotting library would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import labels
from coursepulse.functions.labels import label_or_code, map_label
from coursepulse.operators.quantiles import (approx_box_stats, exact_box_stats,
                                             outside_whiskers)
from coursepulse.operators.relational import first_in_order, join_dimension

BOX_METRICS = ["s_all_avg", "s_course_viewed_avg", "s_q_attempt_viewed_avg"]
BOX_GROUPS = ["osno_label", "metric"]


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def students_per_semester(logs: DataFrame) -> DataFrame:
    return (_not_null(logs, "num_sem").groupBy("num_sem")
            .agg(F.count_distinct("userid").alias("num_students")))


def stacked_weekly_activity(logs: DataFrame) -> DataFrame:
    """Events per semester, week and year with running stack heights.

    The running sum spans the few years of study within one week, so the
    window partitions are tiny.
    """
    rows = _not_null(logs, "num_sem", "num_week", "kurs")
    agg = rows.groupBy("num_sem", "num_week", "kurs").agg(
        F.coalesce(F.sum("s_all"), F.lit(0)).cast("long").alias("s_all"))
    w = Window.partitionBy("num_sem", "num_week").orderBy("kurs").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return agg.withColumn("stack_top", F.sum("s_all").over(w).cast("long"))


def funding_values(logs: DataFrame) -> DataFrame:
    """Long form ``(osno_label, metric, value)`` of the box-plot measures.

    Only state-funded and fee-paying rows; NULL values are left out.
    """
    rows = logs.where(F.col("name_osno").isin(*labels.FUNDING_CHART))
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                        for m in BOX_METRICS])
    long = rows.select(map_label("name_osno", labels.FUNDING_CHART).alias("osno_label"),
                       F.inline(entries))
    return long.where(F.col("value").isNotNull())


def activity_box_stats(logs: DataFrame) -> DataFrame:
    return exact_box_stats(funding_values(logs), BOX_GROUPS, "value")


def approx_activity_box_stats(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_box_stats(funding_values(logs), BOX_GROUPS, "value", accuracy)


def activity_outliers(logs: DataFrame) -> DataFrame:
    values = funding_values(logs)
    return outside_whiskers(values, exact_box_stats(values, BOX_GROUPS, "value"), BOX_GROUPS,
                            "value")


def weekly_activity_by_year(logs: DataFrame) -> DataFrame:
    agg = (_not_null(logs, "num_week", "kurs").groupBy("num_week", "kurs")
           .agg(F.avg("s_all").alias("s_all")))
    return agg.withColumn("kurs_name", label_or_code("kurs", labels.YEAR_OF_STUDY,
                                                     labels.YEAR_SUFFIX))


def weekly_activity_by_grade(logs: DataFrame) -> DataFrame:
    agg = (_not_null(logs, "num_week", "namer_level").groupBy("num_week", "namer_level")
           .agg(F.avg("s_all").alias("s_all")))
    return agg.withColumn("grade_name", label_or_code("namer_level", labels.GRADE_GROUPS))


def _funnel(logs: DataFrame, code: str, names: dict[int, str]) -> DataFrame:
    rows = logs.where(F.col(code).isin(*names))
    agg = rows.groupBy(map_label(code, names).alias("label")).agg(
        *[F.avg(c).alias(f"_stage{no}") for no, _, c in labels.FUNNEL_STAGES])
    stages = F.array(*[F.struct(F.lit(no).alias("stage_no"), F.lit(title).alias("stage"),
                                F.col(f"_stage{no}").alias("value"))
                       for no, title, _ in labels.FUNNEL_STAGES])
    long = agg.select("label", F.col("_stage1").alias("_initial"), F.inline(stages))
    pct = F.when(F.col("_initial") != 0, 100.0 * F.col("value") / F.col("_initial"))
    return long.select("label", "stage_no", "stage", "value", pct.alias("pct_initial"))


def funnel_by_level(logs: DataFrame) -> DataFrame:
    return _funnel(logs, "leveled", labels.FUNNEL_LEVELS)


def funnel_by_grade(logs: DataFrame) -> DataFrame:
    return _funnel(logs, "namer_level", labels.GRADE_GROUPS)


def _named_rows(logs: DataFrame, departments: DataFrame, cols: list[str]) -> DataFrame:
    j = join_dimension(logs.select(*cols), departments.select("id", "name"), "depart", "id",
                       "left")
    return j.drop("id")


def students_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    named = _named_rows(logs, departments, ["userid", "depart"]).where(F.col("name").isNotNull())
    return (named.groupBy("name").agg(F.count_distinct("userid").alias("num_students"))
            .orderBy("num_students"))


def approx_students_per_department(logs: DataFrame, departments: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct students per name as a HyperLogLog++ estimate."""
    named = _named_rows(logs, departments, ["userid", "depart"]).where(F.col("name").isNotNull())
    return named.groupBy("name").agg(
        F.approx_count_distinct("userid", rsd).alias("num_students"))


# Registers of a student sketch, as a power of two; estimates err by about 0.8 percent.
SKETCH_SIZE = 14


def weekly_student_sketches(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """``name, num_week, students``: a mergeable summary of the distinct students.

    Small enough to store: one row per department name and week, whatever the
    logs hold. Rows without a name or week are left out.
    """
    named = _named_rows(logs, departments, ["userid", "num_week", "depart"]).where("name IS NOT NULL AND num_week IS NOT NULL")
    return named.groupBy("name", "num_week").agg(F.hll_sketch_agg("userid", F.lit(SKETCH_SIZE)).alias("students"))


def students_by_week_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct students of every name between any two of its weeks.

    Reads the stored summaries only. Their number is bounded by the calendar,
    so joining the weeks of a name with each other stays small.
    """
    weeks = sketches.select("name", "num_week")
    ranges = weeks.withColumnRenamed("num_week", "first_week").join(weeks.withColumnRenamed("num_week", "last_week"), "name").where(
        "first_week <= last_week")
    inside = ranges.join(sketches, "name").where("num_week BETWEEN first_week AND last_week")
    return inside.groupBy("name", "first_week", "last_week").agg(
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("num_students"))


def approx_students_per_course(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (_not_null(logs, "courseid").groupBy("courseid")
            .agg(F.approx_count_distinct("userid", rsd).alias("students")))


def department_size_vs_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Students and mean grade per name over one row per enrolment.

    The kept row of an enrolment is its earliest week, then the least
    department code, grade and name (NULLs last), picked by one ``min``.
    """
    named = _named_rows(logs, departments, ["userid", "courseid", "num_week", "depart",
                                            "namer_level"])
    pick = first_in_order(
        [("num_week", True, True), ("depart", True, True), ("namer_level", True, True),
         ("name", True, True)],
        {"name": "name", "grade": "namer_level"})
    kept = named.groupBy("userid", "courseid").agg(pick.alias("_k")).select(
        "userid", F.col("_k.name").alias("name"), F.col("_k.grade").alias("grade"))
    return (kept.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count_distinct("userid").alias("num_students"),
                 F.avg("grade").alias("avg_grade")))
