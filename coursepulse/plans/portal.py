"""The portal's own storage: loading delivered files and keeping the mart current.

A store is a folder on storage that the cluster shares:

* ``exports/v=<n>``: one load each, with its typed ``rows``, a report per file in
  ``files`` and in ``set_aside`` the records without a student, course or week;
* ``departments/v=<n>``: the department list, whole;
* ``records``: the current record of every student, course and week;
* ``mart/v=<n>``: the published marts.

Every step is numbered after the load it works on, so a run that failed anywhere
is simply started again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.relational import reuse
from coursepulse.plans import ingest, mart
from coursepulse.sources import csv_exports, csv_files, named_tables, snapshots
from coursepulse.sources.keyed_tables import KeyedTable

MART_TABLE = "dmr.analytics_student_performance"
_SOURCED = ", ".join(["file_name string", "line_no int", "received_at timestamp_ntz", *[f"{n} {k}" for n, k in schemas.USER_LOGS_COLUMNS]])


def _loads(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    paths = snapshots.all_versions(spark, f"{store}/exports", part)
    return spark.read.parquet(*paths) if paths else None


def loaded_logs(spark: SparkSession, store: str) -> DataFrame:
    """Every typed row loaded so far, in the 22 log columns."""
    rows = _loads(spark, store, "rows")
    rows = spark.createDataFrame([], _SOURCED) if rows is None else rows
    return rows.select(*schemas.USER_LOGS_NAMES)


def load_portal_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load a folder of ``.csv`` exports and ``departments.csv``; returns a report per file.

    A file with a bad line loads nothing. A file loaded earlier under the same
    name is skipped and not reported again, so a landing folder can be loaded
    whole every night; a rejected one is tried again. A folder without a
    department list leaves the stored one as it is. Nothing is visible before
    everything is written.

    ``table_name, file_name, rejected, rows_loaded, total_events``; the events
    are NULL where no row counts any, and for departments.
    """
    lines = csv_files.read_lines(spark, folder)
    earlier = _loads(spark, store, "files")
    if earlier is not None:
        lines = lines.join(earlier.where("NOT rejected").select("file_name").distinct(), "file_name", "left_anti")
    typed = csv_exports.parsed_once(lines)
    files = reuse(csv_exports.file_reports(lines, typed))
    target = snapshots.new_version(spark, f"{store}/exports")
    accepted = csv_exports.without_files(typed, files.where("rejected"), keep_source=True)
    accepted.write.mode("overwrite").parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    rows.where(" OR ".join(f"{c} IS NULL" for c in ingest.RECORD_KEY)).write.mode("overwrite").parquet(f"{target}/set_aside")
    counts = rows.groupBy("file_name").agg(F.count("*").alias("rows_loaded"), F.sum("s_all").alias("total_events"))
    files.join(counts, "file_name", "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)).cast("long")) \
        .write.mode("overwrite").parquet(f"{target}/files")
    report = spark.read.parquet(f"{target}/files").select(F.lit("user_logs").alias("table_name"), "file_name", "rejected", "rows_loaded", "total_events")
    if csv_files.DEPARTMENTS_FILE in snapshots.subfolders(spark, folder, ""):
        departments = snapshots.publish(csv_files.read_departments(spark, f"{folder}/{csv_files.DEPARTMENTS_FILE}"), f"{store}/departments")
        report = report.unionByName(spark.read.parquet(departments).agg(F.count("*").alias("rows_loaded")).select(
            F.lit("departments").alias("table_name"), F.lit(csv_files.DEPARTMENTS_FILE).alias("file_name"), F.lit(False).alias("rejected"),
            "rows_loaded", F.lit(None).cast("long").alias("total_events")))
    snapshots.commit(spark, target)
    return report


def rejected_exports(spark: SparkSession, store: str) -> DataFrame:
    """Files whose every delivery so far was rejected, with the first bad line of the last one."""
    files = _loads(spark, store, "files")
    if files is None:
        files = spark.createDataFrame([], "file_name string, rejected boolean, received_at timestamp_ntz, line_no int, reason string, "
                                          "column_name string, line string, bad_lines long")
    last = F.max(F.struct("received_at", "line_no", "reason", "column_name", "line", "bad_lines")).alias("last")
    return files.groupBy("file_name").agg(F.bool_and("rejected").alias("rejected"), last).where("rejected").select("file_name", "last.*")


def current_records(spark: SparkSession, store: str) -> KeyedTable:
    """The current record of every student, course and week, merged with all finished loads."""
    records = KeyedTable(spark, f"{store}/records", ["userid", "courseid"])
    for number in snapshots.committed_versions(spark, f"{store}/exports"):
        if number > records.version():
            rows = spark.read.parquet(f"{store}/exports/v={number}/rows")
            records.merge(rows.dropna(subset=ingest.RECORD_KEY), ingest.keep_latest, write=number)
    return records


def refresh_from_files(spark: SparkSession, folder: str, store: str, first_mart: DataFrame | None = None,
                       now: _dt.datetime | str | None = None) -> str:
    """Load new files, refresh the mart from what they change and publish it by name.

    Only enrolments in buckets with new records are computed again. The first
    run starts from ``first_mart``, or from nothing. Returns the new version's
    folder; on any failure the published mart stays.
    """
    load_portal_files(spark, folder, store)
    records = current_records(spark, store)
    published = snapshots.latest_path(spark, f"{store}/mart")
    if published:
        stored, since = spark.read.parquet(published), int(snapshots.read_note(spark, published))
    else:
        stored, since = spark.createDataFrame([], schemas.MART) if first_mart is None else first_mart, 0
    changed = records.read(since)
    changed = spark.createDataFrame([], schemas.USER_LOGS) if changed is None else changed
    departments = snapshots.read_latest(spark, f"{store}/departments")
    departments = spark.createDataFrame([], schemas.DEPARTMENTS) if departments is None else departments
    path = snapshots.publish_mart(mart.refresh_mart(stored, changed, departments, now), f"{store}/mart", note=str(records.version()))
    named_tables.point_to(spark, MART_TABLE, path)
    return path


def publish_portal_tables(logs: DataFrame, departments: DataFrame, root: str) -> DataFrame:
    """Publish logs, departments and a new mart by name; returns what readers of the names find.

    ``namespace, table_name, column_count, row_count, total_events`` per table.
    A log row without a student or course fails the run, and all names keep
    showing the tables of the run before.
    """
    spark = logs.sparkSession
    named_tables.publish_tables({"public.user_logs": logs, "public.departments": departments, MART_TABLE: mart.build_mart(logs, departments)}, root)
    found = []
    for name, events in (("public.user_logs", "s_all"), ("public.departments", "NULL"), (MART_TABLE, "total_events")):
        table = spark.table(name)
        namespace, short = name.split(".")
        found.append(table.agg(F.count("*").alias("row_count"), F.expr(f"CAST(sum({events}) AS LONG)").alias("total_events")).select(
            F.lit(namespace).alias("namespace"), F.lit(short).alias("table_name"), F.lit(len(table.columns)).alias("column_count"), "row_count", "total_events"))
    return found[0].unionByName(found[1]).unionByName(found[2])
