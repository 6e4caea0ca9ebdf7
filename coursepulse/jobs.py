"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the portal tables as ``<name>.parquet``
(``user_logs``, ``user_logs_csv``, ``user_logs_legacy``,
``performance_snapshot``, ``departments``). Each function returns the
job's result as a lazy DataFrame; nothing runs until it is written or
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans import analytics, charts, deliveries, early_warning, ingest, mart, portal, quality, reports, tracking
from coursepulse.session import shared_root
from coursepulse.sources import snapshots
from coursepulse.sources.tables import PortalTables


def _t(spark: SparkSession, tables_dir: str) -> PortalTables:
    return PortalTables(spark, tables_dir)


# Loading and repair.
def load_user_logs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_user_logs_csv(_t(spark, tables_dir).user_logs_csv)


def csv_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.csv_line_errors(_t(spark, tables_dir).user_logs_csv)


def stage_raw_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stage_raw_user_logs(_t(spark, tables_dir).user_logs_csv)


def normalize_legacy_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_legacy_logs(_t(spark, tables_dir).user_logs_legacy)


def legacy_value_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.legacy_value_errors(_t(spark, tables_dir).user_logs_legacy)


def mean_cleaned_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mean_cleaned_activity(_t(spark, tables_dir).user_logs_legacy)


def coerce_legacy_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coerce_legacy_numeric(_t(spark, tables_dir).user_logs_legacy)


# Data quality.
def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_t(spark, tables_dir).user_logs)


def log_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.log_key_violations(_t(spark, tables_dir).user_logs)


def distinct_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_user_logs(_t(spark, tables_dir).user_logs)


def department_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.department_key_check(_t(spark, tables_dir).departments)


# The performance mart.
def build_student_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.build_mart(t.user_logs, t.departments)


def refresh_student_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.refresh_mart(t.performance_snapshot, t.user_logs, t.departments)


def mart_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_base(_t(spark, tables_dir).user_logs)


def mart_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.mart_department(t.user_logs, t.departments)


def mart_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_education(_t(spark, tables_dir).user_logs)


def mart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_totals(_t(spark, tables_dir).user_logs)


def mart_weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_weekly_average(_t(spark, tables_dir).user_logs)


def mart_peak_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_peak_week(_t(spark, tables_dir).user_logs)


def mart_activity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_activity_category(_t(spark, tables_dir).user_logs)


def mart_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_consistency(_t(spark, tables_dir).user_logs)


def mart_consistency_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_consistency_by_course(_t(spark, tables_dir).user_logs)


def enrolment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-enrolment measure of the mart, with logged and active weeks."""
    return reports.enrolment_profile(_t(spark, tables_dir).user_logs)


def insert_new_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.insert_new_enrolments(t.performance_snapshot, t.user_logs)


def update_mart_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.update_mart_measures(t.performance_snapshot, t.user_logs)


# Reports.
def logs_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.logs_with_department(t.user_logs, t.departments)


def department_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_count(_t(spark, tables_dir).user_logs)


def courses_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.courses_per_department(t.user_logs, t.departments)


def shared_course_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_course_count(_t(spark, tables_dir).user_logs)


def shared_course_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.shared_course_departments(t.user_logs, t.departments)


def most_shared_course_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.most_shared_course_grade(t.user_logs, t.departments)


def students_per_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.students_per_grade(_t(spark, tables_dir).user_logs)


def course_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.course_count(_t(spark, tables_dir).user_logs)


def most_active_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_active_student(_t(spark, tables_dir).user_logs)


def most_active_student_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_active_student_grade(_t(spark, tables_dir).user_logs)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_rows(_t(spark, tables_dir).user_logs)


def weekly_mean_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_mean_activity(_t(spark, tables_dir).user_logs)


def top_department_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.top_department_by_grade(t.user_logs, t.departments)


def grade_extremes_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.grade_extremes_union(t.user_logs, t.departments)


def most_failing_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.most_failing_department(t.user_logs, t.departments)


def weekly_activity_by_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_activity_by_funding(_t(spark, tables_dir).user_logs)


def peak_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_week(_t(spark, tables_dir).user_logs)


def peak_week_by_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_week_by_funding(_t(spark, tables_dir).user_logs)


def sample_log_rows(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    from coursepulse.operators.relational import FILE_PLACE, sample_rows
    return sample_rows(_t(spark, tables_dir).user_logs, n, seed, FILE_PLACE)


def top_courses_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_courses_by_events(_t(spark, tables_dir).user_logs)


def unpivot_activity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from coursepulse.operators.relational import unpivot_metrics
    from coursepulse.schemas import ACTIVITY_COLUMNS
    return unpivot_metrics(_t(spark, tables_dir).user_logs, ["userid", "courseid", "num_week"],
                           ACTIVITY_COLUMNS)


def decode_log_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.decode_log_labels(_t(spark, tables_dir).user_logs)


def enrolment_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.enrolment_weeks(_t(spark, tables_dir).user_logs)


def inactive_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inactive_enrolments(_t(spark, tables_dir).user_logs)


def course_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.course_summary(_t(spark, tables_dir).user_logs)


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.department_summary(t.user_logs, t.departments)


def department_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_changes(_t(spark, tables_dir).user_logs)


def students_per_department_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.students_per_department_grade(t.user_logs, t.departments)


def weekly_activity_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_activity_by_level(_t(spark, tables_dir).user_logs)


def weekly_activity_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.weekly_activity_by_department(t.user_logs, t.departments)


def term_activity_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.term_activity_comparison(t.user_logs, t.user_logs_legacy)


# Chart datasets.
def students_per_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.students_per_semester(_t(spark, tables_dir).user_logs)


def stacked_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.stacked_weekly_activity(_t(spark, tables_dir).user_logs)


def activity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.activity_box_stats(_t(spark, tables_dir).user_logs)


def activity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.activity_outliers(_t(spark, tables_dir).user_logs)


def weekly_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.weekly_activity_by_year(_t(spark, tables_dir).user_logs)


def weekly_activity_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.weekly_activity_by_grade(_t(spark, tables_dir).user_logs)


def funnel_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.funnel_by_level(_t(spark, tables_dir).user_logs)


def funnel_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.funnel_by_grade(_t(spark, tables_dir).user_logs)


def students_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return charts.students_per_department(t.user_logs, t.departments)


def department_size_vs_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return charts.department_size_vs_grade(t.user_logs, t.departments)


# Approximate aggregates for very large logs.
def approx_students_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return charts.approx_students_per_department(t.user_logs, t.departments)


def approx_students_by_week_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the weekly summaries, then answer every range from them."""
    t = _t(spark, tables_dir)
    stored = snapshots.publish(charts.weekly_student_sketches(t.user_logs, t.departments), f"{shared_root(spark)}/student-sketches")
    return charts.students_by_week_range(spark.read.parquet(stored))


def approx_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.approx_students_per_course(_t(spark, tables_dir).user_logs)


def approx_activity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.approx_activity_box_stats(_t(spark, tables_dir).user_logs)


# Statistics and models.
def funding_activity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.funding_activity_test(_t(spark, tables_dir).user_logs)


def grade_activity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.grade_activity_correlation(_t(spark, tables_dir).user_logs)


def department_size_grade_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.department_size_grade_correlation(t.user_logs, t.departments)


def grade_from_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.grade_from_activity(_t(spark, tables_dir).user_logs)


def activity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.activity_clusters(_t(spark, tables_dir).user_logs)


def grade_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.grade_model_quality(_t(spark, tables_dir).user_logs)


# Following students and the stored mart over time.
def activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.activity_gaps(_t(spark, tables_dir).user_logs)


def activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.activity_retention(_t(spark, tables_dir).user_logs)


def exam_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.exam_conflicts(_t(spark, tables_dir).user_logs)


def early_failure_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_warning.early_failure_warning(_t(spark, tables_dir).user_logs)


def early_warning_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_warning.early_warning_quality(_t(spark, tables_dir).user_logs)


def weekly_totals_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.weekly_totals_as_reported(_t(spark, tables_dir).user_logs_csv)


def log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deliveries.log_audit(t.user_logs, t.user_logs_csv)


def student_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.student_summary(_t(spark, tables_dir).user_logs)


def mart_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.mart_rollup(_t(spark, tables_dir).performance_snapshot)


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tracking.mart_audit(t.performance_snapshot, t.user_logs)


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.mart_history(_t(spark, tables_dir).read("performance_versions"))


# From landed exports to current rows and a refreshed mart.
def legacy_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.legacy_type_profile(_t(spark, tables_dir).user_logs_legacy)


def latest_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.latest_export_rows(_t(spark, tables_dir).user_logs_csv)


def refresh_mart_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mart.refresh_mart(t.performance_snapshot, ingest.latest_export_rows(t.user_logs_csv), t.departments)


def publish_portal_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return portal.publish_portal_tables(t.user_logs, t.departments, f"{shared_root(spark)}/portal-tables")


# Caller-written SQL.
DEFAULT_AD_HOC_SQL = """
SELECT l.depart, d.name, count(*) AS rows, count(DISTINCT l.userid) AS students,
       sum(l.s_all) AS total_events
FROM user_logs l LEFT JOIN departments d ON l.depart = d.id
GROUP BY l.depart, d.name
"""


def ad_hoc_sql(spark: SparkSession, tables_dir: str, text: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Run SQL over the portal tables registered as views of their names."""
    _t(spark, tables_dir).register_views()
    return spark.sql(text)
