"""Following students and the stored mart over time.

Reports for advisers (who is drifting away, how a student does over all
courses) and for the people who run the mart (is it stale, what did each
refresh change, what do the totals look like per department).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import labels
from coursepulse.plans.mart import AVG_TYPE, SCORE_TYPE, enrolment_measures, latest_codes
from coursepulse.schemas import MART_KEY, MART_TOTALS

AUDITED = [total for total, _ in MART_TOTALS] + ["peak_activity_week"]
VERSIONED = {**{total: "int" for total, _ in MART_TOTALS}, "avg_weekly_events": AVG_TYPE,
             "peak_activity_week": "int", "consistency_score": SCORE_TYPE,
             "activity_category": "string"}


def activity_gaps(logs: DataFrame) -> DataFrame:
    """Per enrolment, its longest break and the weeks since its last activity.

    A week is active if one of its rows has events. Enrolments without an
    active week do not appear. Weeks are collected as a set per enrolment,
    which a term's calendar bounds.
    """
    active = logs.where("userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0")
    weeks = active.groupBy("userid", "courseid").agg(
        F.sort_array(F.collect_set("num_week")).alias("weeks"))
    gaps = F.transform("weeks", lambda week, i: F.when(i == 0, 0).otherwise(
        week - F.get("weeks", i - 1) - 1))
    first, last = F.get("weeks", F.lit(0)), F.element_at("weeks", -1)
    newest = logs.agg(F.max("num_week")).scalar()
    return weeks.select("userid", "courseid", first.alias("first_active_week"),
                        last.alias("last_active_week"), F.array_max(gaps).alias("longest_gap"),
                        (newest - last).alias("weeks_since_active"))


def activity_retention(logs: DataFrame) -> DataFrame:
    """How many enrolments that became active in one week are still active later.

    ``start_week, weeks_since_start, enrolments, active, not_returning,
    retention`` for every week from the start to the newest one logged. Each
    enrolment is reduced to its set of active weeks, and all that follows works
    on counts per pair of weeks.
    """
    active = logs.where("userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0")
    weeks = active.groupBy("userid", "courseid").agg(F.collect_set("num_week").alias("weeks"))
    weeks = weeks.select(F.array_min("weeks").alias("start_week"), F.array_max("weeks").alias("last_week"), "weeks")
    seen = weeks.select("start_week", "last_week", F.explode("weeks").alias("week")).groupBy("start_week", "week").agg(
        F.count("*").alias("active"), F.count_if(F.col("week") == F.col("last_week")).alias("ended"))
    size = seen.where("week = start_week").select("start_week", F.col("active").alias("enrolments"))
    newest = logs.agg(F.max("num_week")).scalar()
    grid = size.select("start_week", "enrolments", F.explode(F.sequence("start_week", newest)).alias("week"))
    earlier = Window.partitionBy("start_week").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    gone = F.coalesce(F.sum("ended").over(earlier), F.lit(0))
    still = F.coalesce("active", F.lit(0))
    return grid.join(seen, ["start_week", "week"], "left").select(
        "start_week", (F.col("week") - F.col("start_week")).alias("weeks_since_start"), "enrolments", still.alias("active"),
        gone.alias("not_returning"), (still / F.col("enrolments")).alias("retention"))


def exam_conflicts(logs: DataFrame) -> DataFrame:
    """Pairs of courses with common students, and how many sit both assessments on one day.

    ``course_a, course_b, common_students, same_day_students`` with the smaller
    course first. A student's courses meet each other once, with their dates.
    """
    taken = logs.where("userid IS NOT NULL AND courseid IS NOT NULL").groupBy("userid", "courseid").agg(F.collect_set("date_vatt").alias("dates"))
    first, second = taken.toDF("userid", "course_a", "dates_a"), taken.toDF("userid", "course_b", "dates_b")
    both = first.join(second, "userid").where("course_a < course_b")
    return both.groupBy("course_a", "course_b").agg(
        F.count("*").alias("common_students"), F.count_if(F.arrays_overlap("dates_a", "dates_b")).alias("same_day_students"))


def student_summary(logs: DataFrame) -> DataFrame:
    """Per student: courses, events, active weeks, grades and busiest course.

    Rows without a course count only in the events and active weeks. The
    logs are first reduced to one row per student and course.
    """
    courses = logs.where("userid IS NOT NULL").groupBy("userid", "courseid").agg(
        latest_codes().alias("latest"), F.sum("s_all").alias("events"),
        F.collect_set(F.when(F.col("s_all") > 0, F.col("num_week"))).alias("weeks"))
    grade = F.when(F.col("courseid").isNotNull(), F.col("latest.namer_level"))
    busiest = F.when(F.col("courseid").isNotNull() & F.col("events").isNotNull(),
                     F.struct("events", (-F.col("courseid").cast("long")).alias("course")))
    return courses.groupBy("userid").agg(
        F.count("courseid").alias("courses"), F.sum("events").alias("total_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("weeks")))).cast("long").alias("active_weeks"),
        F.avg(grade).alias("mean_grade"), F.count_if(grade == 2).alias("failed_courses"),
        (-F.max(busiest)["course"]).cast("int").alias("top_course"))


def mart_rollup(mart: DataFrame) -> DataFrame:
    """The mart by department, education level and funding, with all subtotals.

    ``depth`` tells how many of the three labels a row is grouped by, so a
    group of NULL labels is never mistaken for a subtotal.
    """
    dims = ["department_name", "education_level", "education_base"]
    return mart.rollup(*dims).agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("depth"),
        F.countDistinct("student_id").alias("students"), F.count(F.lit(1)).alias("enrolments"),
        F.sum("total_events").alias("total_events"), F.avg("final_grade").alias("mean_grade"),
        F.count_if(F.col("activity_category") == labels.ACTIVITY_CATEGORY[1]).alias("low_activity"),
    ).select("depth", *dims, "students", "enrolments", "total_events", "mean_grade", "low_activity")


def _differences(columns: list[str], old: str, new: str) -> Column:
    """How many columns differ between two aliases; NULL equals NULL."""
    return sum((~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))).cast("int") for c in columns)


def mart_audit(mart: DataFrame, logs: DataFrame) -> DataFrame:
    """Enrolments that the stored mart lacks, that left the logs, or that are stale.

    Log rows without a student or course are left out.
    """
    stored = mart.select(*MART_KEY, *AUDITED, F.lit(True).alias("there")).alias("stored")
    fresh = enrolment_measures(logs, strict=False).select(
        *MART_KEY, *AUDITED, F.lit(True).alias("there")).alias("fresh")
    problem = (F.when(F.col("stored.there").isNull(), "missing")
               .when(F.col("fresh.there").isNull(), "gone")
               .when(_differences(AUDITED, "stored", "fresh") > 0, "stale"))
    found = stored.join(fresh, MART_KEY, "full").select(
        *MART_KEY, problem.alias("problem"), F.col("stored.total_events").alias("stored_events"),
        F.col("fresh.total_events").alias("fresh_events"),
        F.when(problem == "stale", _differences(AUDITED, "stored", "fresh")).alias("differences"))
    return found.where("problem IS NOT NULL")


def mart_history(versions: DataFrame) -> DataFrame:
    """What each stored version of the mart added, removed or changed.

    Every version is compared with the one before it, whatever their
    numbers. The list of versions has one row per refresh.
    """
    numbers = versions.select("version").distinct()
    following = numbers.withColumn("next", F.lead("version").over(Window.orderBy("version"))).where("next IS NOT NULL")
    measures = list(VERSIONED)
    now = versions.select("version", *MART_KEY, *measures, F.lit(True).alias("there")).alias("now")
    old = (versions.join(following, "version")
           .select(F.col("next").alias("version"), *MART_KEY, *measures, F.lit(True).alias("there")).alias("old"))
    changed = _differences(measures, "old", "now")
    in_both = F.col("now.there") & F.col("old.there")
    status = (F.when(F.col("old.there").isNull(), "added").when(F.col("now.there").isNull(), "removed")
              .when(changed > 0, "changed").otherwise("unchanged"))
    return now.join(old, ["version", *MART_KEY], "full").select(
        "version", *MART_KEY, status.alias("status"),
        *[F.col(f"now.{c}").cast(kind).alias(c) for c, kind in VERSIONED.items()],
        (F.col("now.total_events").cast("long") - F.col("old.total_events")).alias("events_change"),
        F.when(in_both, changed).alias("changed_measures"))
