"""Loading the CSV exports into the typed weekly activity table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.sources import csv_exports


def load_user_logs_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of every export file that holds no bad line."""
    return csv_exports.accepted_records(lines)


def csv_line_errors(lines: DataFrame) -> DataFrame:
    return csv_exports.line_errors(lines)


def stage_raw_user_logs(lines: DataFrame) -> DataFrame:
    return csv_exports.stage_raw(lines)


def latest_export_rows(lines: DataFrame) -> DataFrame:
    """The current record of every student, course and week, with its source line.

    Exports are resent and corrected: the record received last wins, then the
    greatest file name, then the last line. Records without a full key are
    left out, as are whole files with a bad line.
    """
    return latest_records(csv_exports.accepted_records(lines, keep_source=True))


RECORD_KEY = ["userid", "courseid", "num_week"]


def latest_records(records: DataFrame) -> DataFrame:
    """The typed record received last of every student, course and week, with its source line."""
    rest = [c for c in schemas.USER_LOGS_NAMES if c not in RECORD_KEY]
    latest = F.max(F.struct("received_at", "file_name", "line_no", *rest)).alias("latest")
    return records.dropna(subset=RECORD_KEY).groupBy(*RECORD_KEY).agg(latest).select(*RECORD_KEY, "latest.*").select(
        *schemas.USER_LOGS_NAMES, "file_name", "line_no", "received_at")


def keep_latest(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Current records after ``changes`` arrived, for a stored table of them."""
    return latest_records(changes if stored is None else stored.unionByName(changes))


@dataclass
class LoadReport:
    target: str
    rejected: str


def append_user_logs_csv(lines: DataFrame, target: str, rejected: str) -> LoadReport:
    """Append accepted rows to the typed table at ``target``.

    Rejected files, with their first bad line and reason, are appended to
    ``rejected`` for the senders to fix. Nothing of a rejected file reaches
    the target.
    """
    typed = csv_exports.parsed_once(lines)
    bad = csv_exports.rejected_files(typed)
    bad.write.mode("append").parquet(rejected)
    csv_exports.without_files(typed, bad).write.mode("append").parquet(target)
    return LoadReport(target, rejected)
