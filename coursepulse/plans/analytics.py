"""Statistical tests, correlations and learned models over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import labels
from coursepulse.operators.relational import reuse
from coursepulse.operators.stats import mann_whitney, pearson, spearman
from coursepulse.plans.charts import BOX_METRICS, department_size_vs_grade, funding_values
from coursepulse.plans.mart import enrolment_measures

GRADES = (2, 3, 4, 5)
HOLDOUT_BUCKETS = 5


def funding_activity_test(logs: DataFrame) -> DataFrame:
    """Mann-Whitney U of state-funded against fee-paying values per metric."""
    values = funding_values(logs)
    test = mann_whitney(values, ["metric"], "osno_label", "value",
                        labels.FUNDING_CHART[1], labels.FUNDING_CHART[2])
    metrics = values.sparkSession.createDataFrame([(m,) for m in BOX_METRICS], "metric string")
    out = metrics.join(test, ["metric"], "left")
    both = (F.col("n_first") > 0) & (F.col("n_second") > 0)
    return out.select(
        "metric", F.coalesce("n_first", F.lit(0)).alias("n_budget"),
        F.coalesce("n_second", F.lit(0)).alias("n_contract"),
        F.when(both, F.col("mean_first")).alias("mean_budget"),
        F.when(both, F.col("mean_second")).alias("mean_contract"),
        F.col("u").alias("u_statistic"), "z", F.col("p").alias("p_value"))


def grade_activity_correlation(logs: DataFrame) -> DataFrame:
    """Spearman's rho between an enrolment's total events and final grade."""
    enrol = enrolment_measures(logs).select("total_events", "final_grade")
    return spearman(enrol, "total_events", "final_grade").select(
        "n", F.col("rho").alias("spearman_rho"))


def department_size_grade_correlation(logs: DataFrame, departments: DataFrame) -> DataFrame:
    sizes = department_size_vs_grade(logs, departments)
    return pearson(sizes, "num_students", "avg_grade").select("n", F.col("r").alias("pearson_r"))


# Per-enrolment features of the grade model: counters, ratios, peak week.
NUMERIC_FEATURES = ["total_events", "total_course_views", "total_quiz_views",
                    "total_module_views", "total_submissions", "avg_weekly_events",
                    "consistency_score", "peak_activity_week", "logged_weeks", "active_weeks"]
LABEL_FEATURES = ["education_level", "education_base"]


def enrolment_features(logs: DataFrame) -> DataFrame:
    """Mart measures per enrolment plus the held-out flag of its key hash."""
    m = enrolment_measures(logs)
    holdout = F.pmod(F.xxhash64("student_id", "course_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return m.select(
        "student_id", "course_id", "final_grade",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit(labels.UNKNOWN)).alias(c) for c in LABEL_FEATURES],
        F.log1p(F.greatest(F.coalesce(F.col("total_events").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("log_events"),
        holdout.alias("held_out"))


def _grade_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in LABEL_FEATURES]
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + ["log_events"] + [f"{c}_ix" for c in LABEL_FEATURES],
        outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30,
                                    maxDepth=7, seed=7)
    return Pipeline(stages=[*indexers, assembler, forest])


def grade_model(features: DataFrame):
    """Fit the grade classifier on graded enrolments outside the held-out fifth."""
    train = features.where(~F.col("held_out") & F.col("final_grade").isin(*GRADES)) \
        .withColumn("label", F.col("final_grade").cast("double"))
    return _grade_pipeline().fit(train)


def grade_predictions(logs: DataFrame) -> DataFrame:
    """Every enrolment with its grade, predicted grade and held-out flag.

    A random forest learns the grade from the activity profile. Enrolments
    whose key hashes into the held-out fifth never train it.
    """
    features = reuse(enrolment_features(logs))
    predicted = F.col("prediction").cast("int")
    return grade_model(features).transform(features).select(
        "student_id", "course_id", "final_grade", "held_out",
        F.when(predicted.isin(*GRADES), predicted).otherwise(F.lit(4)).alias("predicted_grade"))


def grade_from_activity(logs: DataFrame) -> DataFrame:
    """Predicted final grade (2 to 5) for every enrolment."""
    return grade_predictions(logs).select("student_id", "course_id", "predicted_grade")


def grade_model_quality(logs: DataFrame) -> DataFrame:
    """Recall of the grade model per grade, on enrolments it has not seen.

    Always one row per grade. ``accuracy`` and ``majority_share``, the share
    of the most common grade, are the same on every row and NULL when nothing
    was held out.
    """
    seen = grade_predictions(logs).where(F.col("final_grade").isin(*GRADES))
    hit = F.col("held_out") & (F.col("predicted_grade") == F.col("final_grade"))
    counts = seen.groupBy(F.col("final_grade").alias("grade")).agg(
        F.count(F.lit(1)).alias("graded"), F.count_if("held_out").alias("held_out"),
        F.count_if(hit).alias("correct"))
    grades = logs.sparkSession.createDataFrame([(g,) for g in GRADES], "grade int")
    rows = grades.join(counts, "grade", "left").fillna(0)
    # Four rows, one per grade.
    every = Window.partitionBy(F.lit(0))
    held = F.sum("held_out").over(every)
    return rows.select(
        "grade", "graded", "held_out", "correct",
        F.try_divide("correct", "held_out").alias("recall"),
        F.try_divide(F.sum("correct").over(every), held).alias("accuracy"),
        F.try_divide(F.max("held_out").over(every), held).alias("majority_share"))


CLUSTER_FEATURES = ["log_events", "consistency_score", "avg_weekly_events", "quiz_share",
                    "submission_share", "course_view_share"]
MOST_CLUSTER_STEPS = 1000


def activity_clusters(logs: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Activity-pattern clusters of enrolments by k-means.

    Features are scale-free shares of the weekly counters plus log volume
    and consistency, standardised; k-means iterates until centres move less
    than the tolerance, and the job fails if they never do. Output: key, cluster and the features used.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    m = enrolment_measures(logs)
    total = F.greatest(F.coalesce(F.col("total_events").cast("double"), F.lit(0.0)), F.lit(0.0))
    def share(c: str):
        return F.when(total > 0, F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / total) \
            .otherwise(F.lit(0.0))
    feats = m.select(
        "student_id", "course_id", F.log1p(total).alias("log_events"),
        F.coalesce(F.col("consistency_score").cast("double"), F.lit(0.0)).alias("consistency_score"),
        F.coalesce(F.col("avg_weekly_events").cast("double"), F.lit(0.0)).alias("avg_weekly_events"),
        share("total_quiz_views").alias("quiz_share"),
        share("total_submissions").alias("submission_share"),
        share("total_course_views").alias("course_view_share"))
    feats = reuse(feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed,
               maxIter=MOST_CLUSTER_STEPS, tol=1e-6),
    ])
    model = pipeline.fit(feats)
    if model.stages[-1].summary.numIter >= MOST_CLUSTER_STEPS:
        raise RuntimeError(f"clusters still move after {MOST_CLUSTER_STEPS} steps")
    return model.transform(feats).select("student_id", "course_id",
                                         F.col("cluster").cast("int").alias("cluster"),
                                         *CLUSTER_FEATURES)
