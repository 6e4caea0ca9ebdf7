"""Parsing the portal's CSV export files.

The exports arrive as text lines ``(file_name, line_no, line, received_at)``.
Parsing is a column expression over those lines, so it is one narrow
projection per task; only rejecting whole files needs a (small) per-file
aggregate. Parsing is also what costs most, so whoever judges files and loads
them parses the lines once and hands the typed records on.

Record rules: a byte-order mark is dropped from line 1 and one trailing
carriage return from every line; line 1 is the header; empty lines and
repeated header lines are skipped. Fields are comma-separated and may be
double-quoted with doubled quotes inside. A bare empty field is NULL, a
quoted empty field the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.functions.parsing import as_decimal_comma, as_dmy_date, as_int
from coursepulse.operators.relational import broadcast_if_few, spread, store_once

HEADER = ",".join(schemas.USER_LOGS_NAMES)
FIELD_COUNT = len(schemas.USER_LOGS_NAMES)
BOM = "﻿"

# One field: a quoted field with doubled quotes inside, or bare text without
# commas or quotes. Possessive quantifiers keep long fields from recursing.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf",({_FIELD})"

# File name, its line number and arrival time travel with every record.
SOURCE_COLUMNS = ["file_name", "line_no", "received_at"]


def compute(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, with every column computed once per row.

    The optimizer copies the expressions behind a column to wherever a later
    filter or lambda refers to it. For parsed fields, that parses a line anew
    for each of its fields, and below the step that spreads lines over the
    cores. It copies nothing out of a generator.
    """
    return df.select(F.array(F.struct(*columns)).alias("_row")).select(F.inline_outer("_row"))


def clean_line(lines: DataFrame) -> Column:
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, "")) \
        .otherwise(F.col("line"))
    return F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)


def records(lines: DataFrame) -> DataFrame:
    """Data records with their raw fields.

    Adds ``text`` (the cleaned line), ``well_quoted`` and ``fields``: the
    field texts as written, quotes included (NULL entries never occur).
    Parsing costs CPU time, so the lines should be spread over the cores before.
    """
    cleaned = lines.select(*SOURCE_COLUMNS, clean_line(lines).alias("text"))
    data = cleaned.where((F.col("line_no") != 1) & (F.col("text") != "")
                         & (F.col("text") != HEADER))
    return compute(
        data, *SOURCE_COLUMNS, "text",
        F.col("text").rlike(_RECORD).alias("well_quoted"),
        F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_NEXT_FIELD), 1)
        .alias("fields"))


def unquote(raw: Column) -> Column:
    """The text of a raw field: NULL when bare empty, quotes undone."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(F.startswith(raw, F.lit('"')), inner).otherwise(raw))


def split_fields(recs: DataFrame) -> DataFrame:
    """Records of exactly 22 well-quoted fields as 22 text columns."""
    ok = recs.where(F.col("well_quoted") & (F.size("fields") == FIELD_COUNT))
    vals = ok.select(*SOURCE_COLUMNS, F.transform("fields", unquote).alias("_vals"))
    return vals.select(*SOURCE_COLUMNS, *[F.col("_vals")[i].alias(name)
                                          for i, name in enumerate(schemas.USER_LOGS_NAMES)])


def stage_raw(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the 22 columns as untyped text."""
    return split_fields(records(spread(lines))).drop("received_at")


_PARSE = {"int": as_int, "double": as_decimal_comma, "date": as_dmy_date}
_RULE = {"int": "integer", "double": "decimal", "date": "date"}


def typed_records(lines: DataFrame) -> DataFrame:
    """Every data record, typed, with the reason of its first failure.

    ``reason`` is NULL for a good record, ``quote`` for an unterminated quote,
    ``width`` for a field count other than 22, else the rule (``integer``,
    ``decimal``, ``date``) of the first failing field, named in
    ``column_name``. A NULL field never fails.

    Each step's columns are computed once, however often later steps refer
    to them.
    """
    recs = records(lines)
    whole = F.col("well_quoted") & (F.size("fields") == FIELD_COUNT)
    shaped = compute(
        recs, *SOURCE_COLUMNS,
        F.when(~F.col("well_quoted"), F.lit("quote")).when(~whole, F.lit("width")).alias("_shape"),
        F.when(whole, F.transform("fields", unquote)).alias("_vals"))
    texts = [F.col("_vals")[i] for i in range(FIELD_COUNT)]
    parsed = compute(shaped, *SOURCE_COLUMNS, "_shape", "_vals", *[
        _PARSE.get(kind, lambda text: text)(text).alias(name)
        for text, (name, kind) in zip(texts, schemas.USER_LOGS_COLUMNS, strict=True)])
    # The first failing field: a non-NULL text whose typed value is NULL.
    first_bad = F.coalesce(*[
        F.when(text.isNotNull() & F.col(name).isNull(), F.lit(i))
        for i, (text, (name, kind)) in enumerate(zip(texts, schemas.USER_LOGS_COLUMNS, strict=True)) if kind in _PARSE])
    rules = F.array(*[F.lit(_RULE.get(kind)) for _, kind in schemas.USER_LOGS_COLUMNS])
    names = F.array(*[F.lit(name) for name in schemas.USER_LOGS_NAMES])
    return compute(
        parsed.withColumn("_first", first_bad), *SOURCE_COLUMNS, *schemas.USER_LOGS_NAMES,
        F.coalesce("_shape", F.get(rules, "_first")).alias("reason"), F.get(names, "_first").alias("column_name"))


def parsed_once(lines: DataFrame) -> DataFrame:
    """``typed_records``, computed now and stored, for use in several plans."""
    return store_once(typed_records(spread(lines)), "parsed-exports")


def line_errors(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, reason, column_name`` of every bad record."""
    return bad_records(typed_records(spread(lines)))


def bad_records(typed: DataFrame) -> DataFrame:
    return typed.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "column_name")


def rejected_files(typed: DataFrame) -> DataFrame:
    """One row per file with a bad record among ``typed``: its first bad line and reason."""
    first = F.min(F.struct("line_no", "reason", "column_name"))
    return bad_records(typed).groupBy("file_name").agg(first.alias("_f"), F.count(F.lit(1)).alias("bad_lines")) \
        .select("file_name", F.col("_f.line_no").alias("first_bad_line"),
                F.col("_f.reason").alias("reason"), F.col("_f.column_name").alias("column_name"),
                "bad_lines")


def file_reports(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per file, telling whether it is rejected and by which line.

    ``file_name, rejected, received_at, line_no, reason, column_name, line,
    bad_lines``: for a rejected file, the first bad record as it was received
    and the number of bad ones; else only the time of the file's first line.
    ``typed`` holds the typed records of ``lines``.
    """
    bad = rejected_files(typed).withColumnRenamed("first_bad_line", "line_no")
    shown = lines.join(bad, ["file_name", "line_no"]).groupBy("file_name", "line_no").agg(
        F.min(F.struct("received_at", "line")).alias("_shown"))
    bad = bad.join(shown, ["file_name", "line_no"])
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    return files.join(bad, ["file_name"], "left").select(
        "file_name", F.col("line_no").isNotNull().alias("rejected"), F.coalesce("_shown.received_at", "_first").alias("received_at"),
        "line_no", "reason", "column_name", F.col("_shown.line").alias("line"), F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))


def accepted_records(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed rows of every file without a bad record."""
    typed = parsed_once(lines)
    return without_files(typed, rejected_files(typed), keep_source)


def without_files(typed: DataFrame, rejected: DataFrame, keep_source: bool = False) -> DataFrame:
    """The typed records of all files but the ``rejected`` ones.

    The names are counted first: if they are few, as usual, the records stay
    where they are instead of being shuffled by file.
    """
    good = typed.join(broadcast_if_few(rejected.select("file_name")), ["file_name"], "left_anti")
    cols = (SOURCE_COLUMNS if keep_source else []) + schemas.USER_LOGS_NAMES
    return good.select(*cols)
