"""Results follow the files that are there, also within one session and after restarts."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.functions.parsing import as_decimal_comma, as_dmy_date, as_int, as_lenient_double
from coursepulse.sources.tables import PortalTables
from coursepulse.streaming import exports


@pytest.fixture
def growing_tables(sf001, tmp_path):
    """Copies of the tables whose logs and exports are folders that can grow."""
    for name in os.listdir(sf001):
        if name in ("user_logs.parquet", "user_logs_csv.parquet"):
            os.mkdir(tmp_path / name)
            shutil.copy(f"{sf001}/{name}", tmp_path / name / "part-0.parquet")
        elif name in ("departments.parquet", "performance_snapshot.parquet"):
            shutil.copy(f"{sf001}/{name}", tmp_path / name)
    return str(tmp_path)


def test_new_log_files_count_in_the_same_session(spark, growing_tables):
    def totals():
        mart = jobs.build_student_mart(spark, growing_tables).agg(F.sum("total_events")).first()[0]
        return mart, jobs.mart_activity_category(spark, growing_tables).count(), jobs.load_user_logs_csv(spark, growing_tables).count()
    before = totals()
    shutil.copy(f"{growing_tables}/user_logs.parquet/part-0.parquet", f"{growing_tables}/user_logs.parquet/part-1.parquet")
    shutil.copy(f"{growing_tables}/user_logs_csv.parquet/part-0.parquet", f"{growing_tables}/user_logs_csv.parquet/part-1.parquet")
    after = totals()
    assert after == (2 * before[0], before[1], 2 * before[2])


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def draw():
        return jobs.sample_log_rows(spark, sf001, 5, 3).collect()
    first = draw()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert draw() == first and len(first) == 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("parse, text, value", [
    (as_int, " +7 ", 7), (as_int, "11\r", None), (as_int, "12\n", None), (as_int, "1.5", None),
    (as_decimal_comma, "9,5", 9.5), (as_decimal_comma, "9,5\n", None), (lambda c: as_decimal_comma(c, padded=True), " 9,5", 9.5),
    (lambda c: as_decimal_comma(c, padded=True), "9,5 ", None), (as_lenient_double, "5.", None), (as_lenient_double, " 5.5 ", 5.5),
    (as_dmy_date, "1.2.2024\n", None)])
def test_text_rules(spark, parse, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse("t")).first()[0] == value


def test_repeated_batches_late_and_doubled_files(spark, sf001, tmp_path):
    lines = PortalTables(spark, sf001).user_logs_csv
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").limit(4).collect()]
    folders = {k: f"{tmp_path}/{k}" for k in ("landing", "typed", "rejected", "weekly", "ck", "ck_weekly")}
    os.mkdir(folders["landing"])

    def land(name, target, age_days):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{tmp_path}/made-{target}")
        part = next(f for f in os.listdir(f"{tmp_path}/made-{target}") if f.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made-{target}/{part}", f"{folders['landing']}/{target}.parquet")
        os.utime(f"{folders['landing']}/{target}.parquet", (time.time() - age_days * 86400,) * 2)

    def ingest():
        exports.start_ingest(spark, folders["landing"], folders["typed"], folders["rejected"], folders["ck"]).awaitTermination()
        exports.start_weekly_activity(spark, folders["typed"], folders["weekly"], folders["ck_weekly"]).awaitTermination()

    land(names[0], "a", 1)
    land(names[1], "b", 1)
    land(names[1], "b-again", 1)
    ingest()
    # Without its commit mark the last batch runs again, as after a crash.
    commits = [f for f in os.listdir(f"{folders['ck']}/commits") if f.isdigit()]
    for name in (max(commits, key=int), f".{max(commits, key=int)}.crc"):
        if os.path.exists(f"{folders['ck']}/commits/{name}"):
            os.remove(f"{folders['ck']}/commits/{name}")
    land(names[2], "late", 30)
    ingest()
    wanted = exports.csv_exports.accepted_records(lines.where(F.col("file_name").isin(names[:3]))).count()
    assert exports.typed_rows(spark, folders["typed"]).count() == wanted
    assert exports.latest(spark, folders["weekly"]).agg(F.sum("rows")).first()[0] == wanted


def test_small_files_share_a_batch(spark, tmp_path):
    # Header lines alone, one file each.
    rows = [(f"f{i}.csv", 1, exports.csv_exports.HEADER) for i in range(20)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn("received_at", F.lit("2024-03-01").cast("timestamp_ntz"))
    lines.repartitionByRange(20, "file_name").write.parquet(f"{tmp_path}/landing")
    exports.start_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/typed", f"{tmp_path}/files", f"{tmp_path}/ck").awaitTermination()
    assert exports.seen_files(spark, f"{tmp_path}/files").agg(F.count("*"), F.count_distinct("batch_id")).first()[:] == (20, 1)
