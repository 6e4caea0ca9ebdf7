"""Declared schemas of the portal tables.

Columns bind by position in the CSV exports, so the order of ``USER_LOGS``
is the export order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 weekly activity columns, in export order, with their types.
USER_LOGS_COLUMNS: list[tuple[str, str]] = [
    ("courseid", "int"),
    ("userid", "int"),
    ("num_week", "int"),
    ("s_all", "int"),
    ("s_all_avg", "double"),
    ("s_course_viewed", "int"),
    ("s_course_viewed_avg", "double"),
    ("s_q_attempt_viewed", "int"),
    ("s_q_attempt_viewed_avg", "double"),
    ("s_a_course_module_viewed", "int"),
    ("s_a_course_module_viewed_avg", "double"),
    ("s_a_submission_status_viewed", "int"),
    ("s_a_submission_status_viewed_avg", "double"),
    ("namer_level", "int"),
    ("name_vatt", "string"),
    ("depart", "int"),
    ("name_osno", "int"),
    ("name_formopril", "int"),
    ("leveled", "int"),
    ("num_sem", "int"),
    ("kurs", "int"),
    ("date_vatt", "date"),
]

USER_LOGS_NAMES = [name for name, _ in USER_LOGS_COLUMNS]
INT_COLUMNS = [name for name, kind in USER_LOGS_COLUMNS if kind == "int"]
MEAN_COLUMNS = [name for name, kind in USER_LOGS_COLUMNS if kind == "double"]

# The five weekly counters and their running means.
COUNTER_COLUMNS = [
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
]
ACTIVITY_COLUMNS = [
    "s_all",
    "s_all_avg",
    "s_course_viewed",
    "s_course_viewed_avg",
    "s_q_attempt_viewed",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed",
    "s_a_submission_status_viewed_avg",
]

# Columns that the older term stores as text.
LEGACY_TEXT_COLUMNS = [
    "s_all_avg",
    "s_course_viewed_avg",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed_avg",
    "namer_level",
    "name_vatt",
    "name_osno",
    "name_formopril",
    "leveled",
    "date_vatt",
]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in columns])


USER_LOGS = struct_of(USER_LOGS_COLUMNS)
USER_LOGS_LEGACY = struct_of(
    [(n, "string" if n in LEGACY_TEXT_COLUMNS else k) for n, k in USER_LOGS_COLUMNS]
)
RAW_USER_LOGS = struct_of([(n, "string") for n in USER_LOGS_NAMES])

DEPARTMENTS = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# The student x course performance mart, in stored column order.
MART_COLUMNS: list[tuple[str, T.DataType]] = [
    ("student_id", T.IntegerType()),
    ("course_id", T.IntegerType()),
    ("department_id", T.IntegerType()),
    ("department_name", T.StringType()),
    ("education_level", T.StringType()),
    ("education_base", T.StringType()),
    ("semester", T.IntegerType()),
    ("course_year", T.IntegerType()),
    ("final_grade", T.IntegerType()),
    ("total_events", T.IntegerType()),
    ("avg_weekly_events", T.DecimalType(10, 2)),
    ("total_course_views", T.IntegerType()),
    ("total_quiz_views", T.IntegerType()),
    ("total_module_views", T.IntegerType()),
    ("total_submissions", T.IntegerType()),
    ("peak_activity_week", T.IntegerType()),
    ("consistency_score", T.DecimalType(5, 2)),
    ("activity_category", T.StringType()),
    ("last_update", T.TimestampNTZType()),
]
MART_NAMES = [n for n, _ in MART_COLUMNS]
MART = T.StructType([T.StructField(n, t, True) for n, t in MART_COLUMNS])
MART_KEY = ["student_id", "course_id"]

# Mart totals and the log counters they sum.
MART_TOTALS = [
    ("total_events", "s_all"),
    ("total_course_views", "s_course_viewed"),
    ("total_quiz_views", "s_q_attempt_viewed"),
    ("total_module_views", "s_a_course_module_viewed"),
    ("total_submissions", "s_a_submission_status_viewed"),
]
