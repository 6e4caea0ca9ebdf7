"""CSV export parsing against a character-by-character Python reading."""

import datetime as dt

import csv_oracle
from compare import normalized_rows
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.relational import spread
from coursepulse.plans import ingest
from coursepulse.sources import csv_exports
from coursepulse.sources.tables import PortalTables
from coursepulse.streaming import exports

HEADER = csv_oracle.HEADER


def _row(**over):
    base = ["90001", "10000001", "7", "11", '"7,5"', "3", '"2"', "2", '"1"', "3", '"2,5"', "0",
            '"0"', "2", "экзамен", "7", "2", "1", "3", "4", "2", "16.06.2024"]
    for k, v in over.items():
        base[csv_oracle.NAMES.index(k)] = v
    return ",".join(base)


def _lines(spark, files):
    at = dt.datetime(2024, 3, 1, 1, 0)
    rows = []
    for f, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((f, i, line, at))
    return spark.createDataFrame(rows, schemas.EXPORT_LINES)


def _compare(spark, df_lines):
    py = [tuple(r) for r in df_lines.collect()]
    accepted, errors, staged = csv_oracle.evaluate(py)
    got_acc = [tuple(r) for r in csv_exports.accepted_records(df_lines, keep_source=True).collect()]
    got_err = [tuple(r) for r in csv_exports.line_errors(df_lines).collect()]
    got_stg = [tuple(r) for r in csv_exports.stage_raw(df_lines).collect()]
    assert normalized_rows(got_acc) == normalized_rows(accepted)
    assert normalized_rows(got_err) == normalized_rows(errors)
    assert normalized_rows(got_stg) == normalized_rows(staged)
    return got_acc, got_err, got_stg


def test_export_tables_match_plain_python(spark, sf001):
    _compare(spark, PortalTables(spark, sf001).user_logs_csv)


def test_odd_lines(spark):
    # Made-up export files exercising each parsing rule.
    files = {
        "a.csv": ["﻿" + HEADER + "\r", _row() + "\r", "", HEADER, _row(s_all=" 12 ") + "\r"],
        "b.csv": [HEADER, _row(name_vatt='"Экзамен, ""устный"""'), _row(name_vatt='""'),
                  _row(name_vatt="")],
        "bad_width.csv": [HEADER, _row() + ",extra"],
        "bad_quote.csv": [HEADER, _row(name_vatt='"open')],
        "bad_int.csv": [HEADER, _row(s_all="1.5")],
        "bad_dec.csv": [HEADER, _row(s_all_avg='"1.234,5"')],
        "bad_date.csv": [HEADER, _row(date_vatt="31.02.2024")],
        "iso_date.csv": [HEADER, _row(date_vatt="2024-06-16")],
        "short_date.csv": [HEADER, _row(date_vatt="1.6.2024")],
        "overflow.csv": [HEADER, _row(userid="2147483648")],
    }
    acc, err, stg = _compare(spark, _lines(spark, files))
    loaded = {r[0] for r in acc}
    assert loaded == {"a.csv", "b.csv", "short_date.csv"}
    reasons = {r[0]: (r[2], r[3]) for r in err}
    assert reasons["bad_width.csv"] == ("width", None)
    assert reasons["bad_quote.csv"] == ("quote", None)
    assert reasons["bad_int.csv"] == ("integer", "s_all")
    assert reasons["bad_dec.csv"] == ("decimal", "s_all_avg")
    assert reasons["bad_date.csv"] == ("date", "date_vatt")
    assert reasons["overflow.csv"] == ("integer", "userid")
    b = {r[1]: r for r in acc if r[0] == "b.csv"}
    vatt = schemas.USER_LOGS_NAMES.index("name_vatt") + 3
    assert b[2][vatt] == 'Экзамен, "устный"'
    assert b[3][vatt] == ""
    assert b[4][vatt] is None


def test_load_is_typed_22_columns(spark, sf001):
    df = ingest.load_user_logs_csv(PortalTables(spark, sf001).user_logs_csv)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == \
        schemas.USER_LOGS_COLUMNS


def test_append_writes_accepted_rows_and_rejected_files(spark, sf001, tmp_path):
    lines = PortalTables(spark, sf001).user_logs_csv
    report = ingest.append_user_logs_csv(lines, str(tmp_path / "typed"), str(tmp_path / "rej"))
    typed = spark.read.parquet(report.target)
    assert typed.count() == csv_exports.accepted_records(lines).count()
    rejected = spark.read.parquet(report.rejected).collect()
    assert {r["file_name"] for r in rejected} == \
        {r["file_name"] for r in csv_exports.line_errors(lines).collect()}


def test_filters_on_parsed_fields_do_not_parse_again(spark, sf001):
    lines = PortalTables(spark, sf001).user_logs_csv
    kept = csv_exports.typed_records(lines).where("userid IS NOT NULL AND num_week > 6 AND reason IS NULL")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_lines_are_parsed_once_for_judging_and_loading(spark, tmp_path, monkeypatch):
    lines = _lines(spark, {"a.csv": [HEADER, _row()], "bad.csv": [HEADER, _row(s_all="x")]})
    parses = []
    parse = csv_exports.typed_records
    monkeypatch.setattr(csv_exports, "typed_records", lambda df: parses.append(1) or parse(df))
    exports.ingest_batch(lines, 0, f"{tmp_path}/typed", f"{tmp_path}/files")
    assert [r["file_name"] for r in exports.typed_rows(spark, f"{tmp_path}/typed").collect()] == ["a.csv"]
    assert len(parses) == 1
    loaded = csv_exports.accepted_records(lines, keep_source=True)
    assert [r["file_name"] for r in loaded.collect()] == ["a.csv"]
    assert "regexp_extract_all" not in loaded._jdf.queryExecution().toString()


def test_parsing_is_spread_over_all_tasks(spark):
    # One full partition and many empty ones, like a file with a single row group.
    uneven = spark.range(0, 8000, 1, 1).union(spark.range(0, 0, 1, 40))
    rows = [r["count"] for r in spread(uneven).groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) >= spark.sparkContext.defaultParallelism and max(rows) < 2 * 8000 / len(rows)


def test_lines_spread_by_key_are_compared_without_another_shuffle(spark):
    # Made-up lines, the first of which arrived twice.
    lines = _lines(spark, {"a.csv": [HEADER, _row()]}).union(_lines(spark, {"a.csv": [HEADER]}))
    once = spread(lines, "line_no", "file_name").dropDuplicates(["line_no", "file_name"])
    assert once.count() == 2
    assert once._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1


def test_files_of_a_batch_are_not_listed_by_a_task_each(spark, tmp_path):
    exports.export_lines(spark, str(tmp_path))
    assert int(spark.conf.get(exports.LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism
