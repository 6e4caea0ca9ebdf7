"""What the portal delivered, when, and whether the loaded logs hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.relational import reuse
from coursepulse.plans.ingest import RECORD_KEY, latest_export_rows
from coursepulse.sources import csv_exports


def weekly_totals_as_reported(lines: DataFrame) -> DataFrame:
    """Every week's records and events as they were known after each delivery day.

    ``as_of, num_week, enrolments, total_events``. Each record is reduced to its
    last state of a day, and each state to its difference from the one before;
    summed up over the days these give the totals, so no day is computed anew.
    Weeks and days are few, whatever the exports hold.
    """
    typed = csv_exports.parsed_once(lines)
    rejected = reuse(csv_exports.rejected_files(typed))
    days = reuse(lines.join(rejected, "file_name", "left_anti").select(F.to_date("received_at").alias("as_of")).distinct())
    records = csv_exports.without_files(typed, rejected, keep_source=True).dropna(subset=RECORD_KEY)
    last = F.max(F.struct("received_at", "file_name", "line_no", "s_all"))
    states = records.groupBy(*RECORD_KEY, F.to_date("received_at").alias("as_of")).agg(last["s_all"].alias("events"))
    before = Window.partitionBy(*RECORD_KEY).orderBy("as_of")
    steps = states.select(
        "num_week", "as_of", F.when(F.row_number().over(before) == 1, 1).otherwise(0).alias("new"),
        (F.coalesce("events", F.lit(0)).cast("long") - F.coalesce(F.lag("events").over(before), F.lit(0))).alias("more"),
        (F.col("events").isNotNull().cast("int") - F.lag(F.col("events").isNotNull().cast("int"), 1, 0).over(before)).alias("counted"))
    changes = reuse(steps.groupBy("num_week", "as_of").agg(*[F.sum(c).alias(c) for c in ("new", "more", "counted")]))
    listed = changes.groupBy("num_week").agg(F.min("as_of").alias("since")).join(days, F.col("as_of") >= F.col("since")).drop("since")
    upto = Window.partitionBy("num_week").orderBy("as_of")
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(upto) for c in ("new", "more", "counted")}
    return listed.join(changes, ["num_week", "as_of"], "left").select(
        "as_of", "num_week", total["new"].cast("long").alias("enrolments"), F.when(total["counted"] > 0, total["more"]).cast("long").alias("total_events"))


def log_audit(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Student, course and week keys at which the logs and the current export records disagree.

    ``problem`` is ``not_loaded``, ``not_exported`` or ``differs``: no log row
    equals the export record in all columns. Log rows without a full key are
    left out.
    """
    values = [c for c in schemas.USER_LOGS_NAMES if c not in RECORD_KEY]
    exported = latest_export_rows(lines).select(*RECORD_KEY, F.struct(*values).alias("sent"), "file_name", "line_no")
    held = logs.dropna(subset=RECORD_KEY).select(*RECORD_KEY, F.struct(*values).alias("held"))
    both = held.join(exported, RECORD_KEY, "full")
    # A key has one export record at most, so its place only splits keys from each other, and needs no sort as a text maximum does.
    keys = both.groupBy(*RECORD_KEY, "file_name", "line_no").agg(
        F.count("held").alias("log_rows"),
        F.bool_or(F.col("held").eqNullSafe(F.col("sent"))).alias("agrees"))
    problem = F.when(F.col("log_rows") == 0, "not_loaded").when(F.col("file_name").isNull(), "not_exported").when(~F.col("agrees"), "differs")
    return keys.select(*RECORD_KEY, problem.alias("problem"), "log_rows", "file_name", "line_no").where("problem IS NOT NULL")
