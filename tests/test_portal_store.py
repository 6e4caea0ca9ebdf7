"""Loading folders of real files and keeping the stored mart current."""

import os
import random

import pytest

from coursepulse import cli, schemas
from coursepulse.plans import ingest, mart, portal
from coursepulse.sources import csv_files, snapshots
from coursepulse.sources.keyed_tables import KeyedTable, replace_by_key

HEADER = ",".join(schemas.USER_LOGS_NAMES)


def record(course, user, week, events, grade=4, depart=1):
    fields = dict(courseid=course, userid=user, num_week=week, s_all=events, namer_level=grade, depart=depart, s_all_avg='"1,5"')
    return ",".join(str(fields.get(n, "")) for n in schemas.USER_LOGS_NAMES)


def write(folder, name, lines, at):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (at, at))


def test_line_numbers_hold_across_parts(spark, tmp_path):
    rng = random.Random(1)
    texts = {"a b+c%25é/x.csv": ["ы" * rng.randrange(40) + "\r" * (i % 2) for i in range(3000)], "y.csv": ["", "end"], "none.csv": []}
    for name, lines in texts.items():
        write(tmp_path, name, lines, 1_700_000_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = csv_files.read_lines(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no, r.line) for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines)}
    assert str(rows.first().received_at) == "2023-11-14 22:13:20"


def test_department_names_are_exact(spark, tmp_path):
    write(tmp_path, "departments.csv", ["id,name", '1,"a,""b"', ",", '3,""', '4,"x\r\ny "', "5, z"], 0)
    got = [tuple(r) for r in csv_files.read_departments(spark, str(tmp_path / "departments.csv")).collect()]
    assert got == [(1, 'a,"b'), (None, None), (3, ""), (4, "x\r\ny "), (5, " z")]


def test_rejected_files_load_nothing_until_mended(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    write(folder, "good.csv", [HEADER, record(1, 1, 6, 5), record(1, "", 6, 7)], 100)
    write(folder, "bad.csv", [HEADER, record(1, 2, 6, 5), record(1, 2, 7, "x")], 100)
    write(folder, "departments.csv", ["id,name", "1,AB"], 100)
    got = {r.file_name: (r.table_name, r.rejected, r.rows_loaded, r.total_events) for r in portal.load_portal_files(spark, folder, store).collect()}
    assert got == {"good.csv": ("user_logs", False, 2, 12), "bad.csv": ("user_logs", True, 0, None), "departments.csv": ("departments", False, 1, None)}
    assert [(r.file_name, r.line_no, r.reason, r.column_name) for r in portal.rejected_exports(spark, store).collect()] == [("bad.csv", 3, "integer", "s_all")]
    assert spark.read.parquet(f"{store}/exports/v=1/set_aside").count() == 1
    write(folder, "bad.csv", [HEADER, record(1, 2, 6, 5)], 200)
    again = portal.load_portal_files(spark, folder, store).collect()
    assert [r.file_name for r in again if r.table_name == "user_logs"] == ["bad.csv"]
    assert portal.loaded_logs(spark, store).count() == 3 and portal.rejected_exports(spark, store).count() == 0


def test_refresh_from_new_files_equals_refresh_from_all(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    write(folder, "departments.csv", ["id,name", "1,AB", "2,CD"], 1)
    rng, stored = random.Random(2), spark.createDataFrame([], schemas.MART)
    for day in range(1, 4):
        # Later files correct weeks of earlier ones, downwards too.
        lines = [record(rng.randrange(3), rng.randrange(8), rng.randrange(6, 10), rng.randrange(9), 4, 1) for _ in range(15)]
        write(folder, f"day{day}.csv", [HEADER, *lines, record(1, "", 6, 9)], day * 1000)
        path = portal.refresh_from_files(spark, folder, store)
        current = ingest.latest_export_rows(csv_files.read_lines(spark, folder))
        want = mart.refresh_mart(stored, current, csv_files.read_departments(spark, f"{folder}/departments.csv")).drop("last_update")
        for got in (spark.read.parquet(path), spark.table(portal.MART_TABLE)):
            assert sorted(map(tuple, got.drop("last_update").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        stored = spark.read.parquet(path)
    # Nothing new: the same mart again.
    again = spark.read.parquet(portal.refresh_from_files(spark, folder, store))
    assert again.exceptAll(spark.read.parquet(path)).count() == 0 and again.count() == want.count()


def test_names_keep_the_old_tables_when_a_build_fails(spark, tmp_path):
    logs = spark.createDataFrame([tuple(dict(courseid=1, userid=1, num_week=6, s_all=5).get(c) for c in schemas.USER_LOGS_NAMES)], schemas.USER_LOGS)
    departments = spark.createDataFrame([(1, "AB")], schemas.DEPARTMENTS)
    got = {tuple(r) for r in portal.publish_portal_tables(logs, departments, str(tmp_path)).collect()}
    assert got == {("public", "user_logs", 22, 1, 5), ("public", "departments", 2, 1, None), ("dmr", "analytics_student_performance", 19, 1, 5)}
    broken = logs.unionByName(logs.drop("userid"), allowMissingColumns=True)
    with pytest.raises(Exception, match="NULL student_id"):
        portal.publish_portal_tables(broken, departments, str(tmp_path))
    assert spark.table("public.user_logs").count() == 1


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], buckets=16)
    assert table.read() is None
    rows = spark.range(100).selectExpr("id AS k", "0 AS v")
    table.merge(rows, replace_by_key(["k"]))
    table.merge(rows.where("k = 7").selectExpr("k", "1 AS v"), replace_by_key(["k"]))
    again = KeyedTable(spark, str(tmp_path), ["k"], buckets=3)
    assert again.buckets == 16 and {(r.k, r.v) for r in again.read().collect()} == {(i, int(i == 7)) for i in range(100)}
    assert len(snapshots.subfolders(spark, f"{tmp_path}/rows/write=2", "bucket=")) == 1 and again.read(since=1).count() < 50
    # A repeated write starts from the state before it.
    again.merge(rows.where("k = 8").selectExpr("k", "2 AS v"), replace_by_key(["k"]), write=2)
    assert {(r.k, r.v) for r in again.read().where("v > 0").collect()} == {(8, 2)}


def test_commands_name_their_input(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["load-files", "--target", str(tmp_path)])
