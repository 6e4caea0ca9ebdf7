"""Warning advisers, week by week, of students who are likely to fail a course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.relational import reuse
from coursepulse.operators.stats import mann_whitney
from coursepulse.plans.mart import latest_codes

FAILED, PASSED = 2, (3, 4, 5)
COUNTERS = ["s_all", "s_course_viewed", "s_q_attempt_viewed", "s_a_course_module_viewed", "s_a_submission_status_viewed"]
FEATURES = [f"{c}_so_far" for c in COUNTERS] + ["this_week", "active_weeks", "logged_weeks", "idle_weeks", "num_week"]


def activity_so_far(logs: DataFrame) -> DataFrame:
    """Each enrolment's weeks with its activity up to then, its outcome and whether it is held out.

    Nothing in a row comes from a later week but ``failed`` (1, 0 or NULL).
    """
    known = logs.where("userid IS NOT NULL AND courseid IS NOT NULL")
    outcome = known.groupBy("userid", "courseid").agg(latest_codes()["namer_level"].alias("grade"))
    weeks = known.where("num_week IS NOT NULL").groupBy("userid", "courseid", "num_week").agg(
        *[F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0)).cast("double").alias(c) for c in COUNTERS])
    upto = Window.partitionBy("userid", "courseid").orderBy("num_week")
    last_active = F.last(F.when(F.col("s_all") > 0, F.col("num_week")), ignorenulls=True).over(upto)
    rows = weeks.select(
        "userid", "courseid", "num_week", *[F.log1p(F.sum(c).over(upto)).alias(f"{c}_so_far") for c in COUNTERS],
        F.log1p("s_all").alias("this_week"), F.count_if(F.col("s_all") > 0).over(upto).alias("active_weeks"),
        F.count("*").over(upto).alias("logged_weeks"), (F.col("num_week") - F.coalesce(last_active, F.min("num_week").over(upto) - 1)).alias("idle_weeks"))
    failed = F.when(F.col("grade") == FAILED, 1.0).when(F.col("grade").isin(*PASSED), 0.0)
    held_out = F.pmod(F.xxhash64("userid", "courseid"), F.lit(5)) == 0
    return rows.join(outcome, ["userid", "courseid"]).select(*rows.columns, failed.alias("failed"), held_out.alias("held_out"))


def failure_risks(logs: DataFrame, max_training_rows: int = 200_000) -> DataFrame:
    """``userid, courseid, num_week, failure_risk, held_out, failed`` of every logged week.

    A forest learns from at most ``max_training_rows`` weeks, chosen by hash, of
    graded enrolments outside the held-out fifth. Without both outcomes among
    them every risk is 0.5.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = reuse(activity_so_far(logs))
    training = reuse(rows.where("NOT held_out AND failed IS NOT NULL").orderBy(F.xxhash64("num_week", "courseid", "userid")).limit(max_training_rows))
    columns = ["userid", "courseid", "num_week"]
    if training.select("failed").distinct().count() < 2:
        return rows.select(*columns, F.lit(0.5).alias("failure_risk"), "held_out", "failed")
    forest = RandomForestClassifier(labelCol="failed", featuresCol="features", numTrees=30, maxDepth=6, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(training)
    risk = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows).select(*columns, risk.alias("failure_risk"), "held_out", "failed")


def early_failure_warning(logs: DataFrame) -> DataFrame:
    """The risk of failing, from 0 to 1, of every enrolment in each of its weeks."""
    return failure_risks(logs).select("userid", "courseid", "num_week", "failure_risk", "held_out")


def early_warning_quality(logs: DataFrame) -> DataFrame:
    """``num_week, failing, passing, told_apart``: how well the risks work on held-out enrolments.

    ``told_apart`` is the share of pairs of a failing and a passing enrolment in
    which the failing one has the higher risk, equal risks counting half.
    """
    judged = failure_risks(logs).where("held_out AND failed IS NOT NULL").withColumn("outcome", F.when(F.col("failed") == 1, "failing").otherwise("passing"))
    tests = mann_whitney(judged, ["num_week"], "outcome", "failure_risk", "failing", "passing")
    return tests.select("num_week", F.col("n_first").alias("failing"), F.col("n_second").alias("passing"),
                        F.try_divide("u", F.col("n_first") * F.col("n_second")).alias("told_apart"))
