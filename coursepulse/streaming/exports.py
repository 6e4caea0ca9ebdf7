"""Continuous ingestion of the CSV export files.

Export files land in a folder as Parquet files of their text lines
``(file_name, line_no, line, received_at)``, one landed file per export
file, so a file always arrives whole and is never split across
micro-batches. Three streaming queries build on that:

* ``start_ingest``: parses each micro-batch, rejects whole files with a bad
  line, appends accepted typed rows and keeps a report of every file. Each batch
  publishes its own partition ``batch_id=<n>`` in one step, and a repeated
  batch leaves a published partition alone, so streams that read the typed
  rows see them once. A file name loads at most once, also within a batch.
* ``start_weekly_activity``: a stateful aggregation over the typed rows,
  published as a snapshot per batch.
* ``start_enrolment_totals``: per-enrolment totals in the state store;
  changed enrolments are upserted into a stored table, of which only the
  buckets that hold them are rewritten.
* ``start_student_mart``: the whole performance mart from the current record of
  every student, course and week, corrections included.

Progress lives in checkpoint folders, so a stopped query resumes where it
left off. All folders must be on storage shared by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse import schemas
from coursepulse.operators.relational import spread
from coursepulse.plans import ingest, mart
from coursepulse.sources import csv_exports, snapshots
from coursepulse.sources.keyed_tables import KeyedTable, replace_by_key

# Typed rows with their source columns, as the ingest writes them.
TYPED_STREAM = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("received_at", T.TimestampNTZType()), *schemas.USER_LOGS.fields,
     T.StructField("batch_id", T.LongType())])


# What is known about a file once it was read.
FILE_REPORT = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("rejected", T.BooleanType()), T.StructField("received_at", T.TimestampNTZType()),
     T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()), T.StructField("column_name", T.StringType()),
     T.StructField("line", T.StringType()), T.StructField("bad_lines", T.LongType()), T.StructField("batch_id", T.LongType())])

# By default a stream skips files much older than the newest one it has seen.
ANY_AGE = "36500d"


# A batch has fixed costs, whatever it holds, and export files are small: a batch
# takes as many as make up this size on disk.
BATCH_BYTES = 512 * 1024 * 1024


# How many tasks look up the files of a batch. By default every file gets a task.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def export_lines(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The landed export lines as a stream, oldest files first.

    Limits the session's tasks for listing files to a few per core.
    """
    spark.conf.set(LISTING_TASKS, min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism))
    return (spark.readStream.schema(schemas.EXPORT_LINES)
            .option("maxBytesPerTrigger", bytes_per_batch).option("maxFileAge", ANY_AGE).parquet(landing))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest_batch(batch: DataFrame, batch_id: int, typed_dir: str, files_dir: str) -> None:
    """Load one micro-batch of export lines; safe to run again for a batch id.

    ``files_dir`` holds one small row per file ever seen. It is written first and
    then decides which files of the batch load, so a batch never reads the
    typed rows of earlier ones, and a repeated batch decides as before.
    """
    # Several plans read the lines and their records, so lines are compared and parsed only once.
    # Both happen where one shuffle puts the lines. Numbers are quicker to sort by than names.
    batch = spread(batch, "line_no", "file_name").dropDuplicates(["line_no", "file_name"]).persist()
    typed = csv_exports.typed_records(batch).persist()
    try:
        _load_batch(batch, typed, batch_id, typed_dir, files_dir)
    finally:
        typed.unpersist()
        batch.unpersist()


def _load_batch(batch: DataFrame, typed: DataFrame, batch_id: int, typed_dir: str, files_dir: str) -> None:
    spark = batch.sparkSession
    mine = f"{files_dir}/batch_id={batch_id}"
    if not _exists(spark, f"{mine}/_SUCCESS"):
        reports = csv_exports.file_reports(batch, typed)
        if _exists(spark, files_dir):
            earlier = seen_files(spark, files_dir).where((F.col("batch_id") < batch_id) & ~F.col("rejected")).select("file_name").distinct()
            reports = reports.join(earlier, "file_name", "left_anti")
        reports.coalesce(1).write.mode("overwrite").parquet(mine)
    if _exists(spark, f"{typed_dir}/batch_id={batch_id}"):
        return
    loading = spark.read.schema(FILE_REPORT).parquet(mine).where("NOT rejected").select("file_name")
    accepted = typed.join(loading, "file_name", "left_semi").select(*csv_exports.SOURCE_COLUMNS, *schemas.USER_LOGS_NAMES)
    (accepted.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(typed_dir))


def seen_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """A report of every file that arrived, with the ``batch_id`` it came in."""
    return spark.read.schema(FILE_REPORT).option("basePath", files_dir).parquet(files_dir)


def rejected_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """``file_name, received_at, line_no, reason, column_name, line, bad_lines`` per rejected file.

    The line is the first bad one as it was received. A name that is delivered
    again keeps its first report, and leaves the list once it loads.
    """
    first = F.min(F.struct("batch_id", "received_at", "line_no", "reason", "column_name", "line", "bad_lines")).alias("first")
    return seen_files(spark, files_dir).groupBy("file_name").agg(F.bool_and("rejected").alias("rejected"), first).where("rejected").select(
        "file_name", *[f"first.{c}" for c in ("received_at", "line_no", "reason", "column_name", "line", "bad_lines")])


def start_ingest(spark: SparkSession, landing: str, typed_dir: str, files_dir: str,
                 checkpoint: str, available_now: bool = True,
                 bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    writer = (export_lines(spark, landing, bytes_per_batch).writeStream
              .foreachBatch(lambda df, i: ingest_batch(df, i, typed_dir, files_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.queryName("export_ingest").start()


def typed_rows(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed rows loaded so far, with their source columns."""
    return spark.read.schema(TYPED_STREAM).parquet(typed_dir).drop("batch_id")


def _typed_stream(spark: SparkSession, typed_dir: str) -> DataFrame:
    return spark.readStream.schema(TYPED_STREAM).option("maxFileAge", ANY_AGE).parquet(typed_dir)


def start_weekly_activity(spark: SparkSession, typed_dir: str, result_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows and mean events per week, kept current in a snapshot table."""
    agg = _typed_stream(spark, typed_dir).groupBy("num_week").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("s_all").alias("_sum"),
        F.count("s_all").alias("_n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select("num_week", "rows",
                              F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
                              .alias("avg_s_all"))
        snapshots.publish(result, result_root, version=batch_id + 1)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.queryName("weekly_activity").start()


ENROLMENT_TOTALS = [("total_events", "s_all"), ("total_course_views", "s_course_viewed"),
                    ("total_quiz_views", "s_q_attempt_viewed"),
                    ("total_module_views", "s_a_course_module_viewed"),
                    ("total_submissions", "s_a_submission_status_viewed")]
ENROLMENT_KEY = ["userid", "courseid"]


def enrolment_totals(spark: SparkSession, table_root: str) -> KeyedTable:
    """The stored totals, one row per enrolment."""
    return KeyedTable(spark, table_root, ENROLMENT_KEY)


def upsert_enrolments(changed: DataFrame, batch_id: int, table_root: str) -> None:
    """Replace the changed enrolments in the stored table.

    A replayed batch starts from the table as earlier batches left it.
    """
    rows = changed.select(*ENROLMENT_KEY, *[t for t, _ in ENROLMENT_TOTALS],
                          F.size("_weeks").cast("long").alias("logged_weeks"),
                          "last_received_at")
    enrolment_totals(changed.sparkSession, table_root).merge(rows, replace_by_key(ENROLMENT_KEY), write=batch_id + 1)


def start_enrolment_totals(spark: SparkSession, typed_dir: str, table_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-enrolment totals in the state store, upserted as they change."""
    rows = _typed_stream(spark, typed_dir).where(
        F.col("userid").isNotNull() & F.col("courseid").isNotNull())
    agg = rows.groupBy(*ENROLMENT_KEY).agg(
        *[F.sum(src).alias(t) for t, src in ENROLMENT_TOTALS],
        F.collect_set("num_week").alias("_weeks"),
        F.max("received_at").alias("last_received_at"))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda df, i: upsert_enrolments(df, i, table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.queryName("enrolment_totals").start()


def update_mart(batch: DataFrame, batch_id: int, root: str, departments: DataFrame) -> None:
    """Merge newly loaded rows into the current records and publish the mart anew.

    Only buckets with new records are read and computed again; the other
    enrolments' measures are taken as stored. Records without a student,
    course or week are set aside below ``root``.
    """
    spark = batch.sparkSession
    has_key = " AND ".join(f"{c} IS NOT NULL" for c in ingest.RECORD_KEY)
    batch.where(f"NOT ({has_key})").write.mode("overwrite").parquet(f"{root}/set_aside/batch_id={batch_id}")
    records = KeyedTable(spark, f"{root}/records", ENROLMENT_KEY)
    write = records.merge(batch.where(has_key).drop("batch_id"), ingest.keep_latest, write=batch_id + 1)
    changed = records.read(since=batch_id)
    measures = KeyedTable(spark, f"{root}/measures", schemas.MART_KEY)
    if changed is not None:
        measures.merge(mart.enrolment_measures(changed), replace_by_key(schemas.MART_KEY), write=write)
        snapshots.publish_mart(mart.finished_mart(measures.read(), departments), f"{root}/mart")


def start_student_mart(spark: SparkSession, typed_dir: str, root: str, departments: DataFrame,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The student-by-course mart, kept current below ``root`` as typed rows arrive."""
    writer = (_typed_stream(spark, typed_dir).writeStream
              .foreachBatch(lambda df, i: update_mart(df, i, root, departments))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.queryName("student_mart").start()


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    return snapshots.read_latest(spark, root)
