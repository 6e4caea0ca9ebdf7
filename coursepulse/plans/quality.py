"""Data-quality checks and the repair of the older, half-typed term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse import schemas
from coursepulse.functions.parsing import as_decimal_comma, as_dmy_date, as_int, strict
from coursepulse.operators.relational import broadcast_if_small, key_violations, profile_columns

LOG_GRAIN = ["userid", "courseid", "num_week"]

# Legacy text columns converted to numbers or dates, and how.
LEGACY_CONVERSIONS = {
    "s_all_avg": "decimal",
    "s_course_viewed_avg": "decimal",
    "s_q_attempt_viewed_avg": "decimal",
    "s_a_course_module_viewed_avg": "decimal",
    "s_a_submission_status_viewed_avg": "decimal",
    "namer_level": "integer",
    "name_osno": "integer",
    "name_formopril": "integer",
    "leveled": "integer",
    "date_vatt": "date",
}


def column_profile(logs: DataFrame) -> DataFrame:
    return profile_columns(logs)


def log_key_violations(logs: DataFrame) -> DataFrame:
    return key_violations(logs, LOG_GRAIN)


def distinct_user_logs(logs: DataFrame) -> DataFrame:
    """Every distinct row once.

    Few rows are copies, so comparing them before the shuffle would only fill
    the memory of each scanning task. Copies meet by all columns but the
    fractional ones, of which equal values can differ in their bits.
    """
    exact = [f.name for f in logs.schema.fields if f.dataType != T.DoubleType()]
    return logs.repartition(*exact).distinct()


def department_key_check(departments: DataFrame) -> DataFrame:
    """One row per department row and problem: NULL or repeated id, bad name."""
    ids = departments.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"))
    j = departments.join(broadcast_if_small(ids), ["id"], "left")
    name = F.col("name")
    problems = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("_rows") > 1, F.lit("duplicate_id")),
        F.when(name.isNull(), F.lit("null_name")),
        F.when(name.rlike(r"^\s*$"), F.lit("blank_name")),
        F.when(name.rlike(r"^\s|\s$"), F.lit("padded_name")),
    )
    return (j.select("id", "name", F.explode(F.filter(problems, lambda p: p.isNotNull()))
                     .alias("problem")))


def _legacy_value(column: str, kind: str) -> Column:
    if kind == "decimal":
        return as_decimal_comma(column, padded=True)
    if kind == "integer":
        return as_int(column)
    return as_dmy_date(column)


def normalize_legacy_logs(legacy: DataFrame) -> DataFrame:
    """The typed 22-column table; any unconvertible text fails the job.

    Conversion runs in one projection; a failing value raises at run time,
    so no partial output is produced.
    """
    cols = []
    for name, kind in schemas.USER_LOGS_COLUMNS:
        if name in LEGACY_CONVERSIONS:
            conv = _legacy_value(name, LEGACY_CONVERSIONS[name])
            cols.append(strict(conv, name, f"cannot convert {name}").cast(kind).alias(name))
        else:
            cols.append(F.col(name).cast(kind).alias(name))
    return legacy.select(*cols)


def legacy_value_errors(legacy: DataFrame) -> DataFrame:
    """Every non-NULL legacy text the strict conversion would reject."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 (F.col(name).isNotNull() & _legacy_value(name, kind).isNull()).alias("_bad"))
        for name, kind in LEGACY_CONVERSIONS.items()
    ])
    bad = F.filter(entries, lambda e: e["_bad"])
    return (legacy.select("courseid", "userid", "num_week", F.inline(bad))
            .select("courseid", "userid", "num_week", "column_name", "value"))


def mean_cleaned_activity(legacy: DataFrame) -> DataFrame:
    value = strict(as_decimal_comma("s_all_avg", padded=True), "s_all_avg",
                   "cannot convert s_all_avg")
    return legacy.agg(F.avg(value).alias("avg_activity"))


def coerce_legacy_numeric(legacy: DataFrame) -> DataFrame:
    """Lenient numbers: counters exactly, means only when point-decimal text."""
    from coursepulse.functions.parsing import as_lenient_double
    cols = []
    for name in schemas.ACTIVITY_COLUMNS:
        if name in LEGACY_CONVERSIONS:
            cols.append(as_lenient_double(name).alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return legacy.select("courseid", "userid", "num_week", *cols)


def legacy_type_profile(legacy: DataFrame) -> DataFrame:
    """Types and value counts of every column before and after the repair.

    Equal counts show that the repair lost no value; a value that cannot be
    converted fails the job.
    """
    after = profile_columns(normalize_legacy_logs(legacy)).select(
        "position", F.col("data_type").alias("type_after"), F.col("non_null").alias("non_null_after"))
    return profile_columns(legacy).join(after, "position").select(
        "position", "column_name", F.col("data_type").alias("type_before"), "type_after",
        F.col("non_null").alias("non_null_before"), "non_null_after")
