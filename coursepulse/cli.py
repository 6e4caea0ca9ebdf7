"""Command-line entry points for loading files and for the stored performance mart.

    python -m coursepulse.cli load-files     --folder DIR --target STORE
    python -m coursepulse.cli refresh-from-files --folder DIR --target STORE
    python -m coursepulse.cli publish-tables --tables DIR --target STORE
    python -m coursepulse.cli build-mart     --tables DIR --target ROOT
    python -m coursepulse.cli refresh-mart   --tables DIR --target ROOT [--retries 1]

``load-files`` loads a folder of ``.csv`` exports and ``departments.csv``.
``refresh-from-files`` does the same, then refreshes the mart from what is new and
publishes it as ``dmr.analytics_student_performance``; both log the rejected files.
``publish-tables`` publishes logs, departments and a new mart as named tables.

``--tables`` is a folder of the portal tables as ``<name>.parquet``.
``--target`` is the mart's folder of versioned snapshots; it is created if
absent. A new version is committed only after it is completely written, so
a failed run publishes nothing and readers keep the previous version.

``refresh-mart`` starts from the newest committed version, or from the
folder's ``performance_snapshot`` table when the target holds none yet.
The refreshing commands are meant to run daily at 02:00 (cron ``0 2 * * *``); a failed run is
retried after ``--retry-delay`` seconds, and a missed day is not caught up
because every run refreshes from the current logs.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from coursepulse.plans import mart, portal
from coursepulse.session import build_session
from coursepulse.sources import snapshots
from coursepulse.sources.tables import PortalTables

log = logging.getLogger("coursepulse")


def build(spark, tables: str, target: str) -> str:
    t = PortalTables(spark, tables)
    return snapshots.publish_mart(mart.build_mart(t.user_logs, t.departments), target)


def refresh(spark, tables: str, target: str) -> str:
    t = PortalTables(spark, tables)
    stored = snapshots.read_latest(spark, target)
    if stored is None:
        stored = t.performance_snapshot
    return snapshots.publish_mart(
        mart.refresh_mart(stored, t.user_logs, t.departments), target)


def log_rejected(spark, store: str) -> None:
    for r in portal.rejected_exports(spark, store).orderBy("file_name").toLocalIterator():
        log.warning("rejected %s: line %d, %s %s (%d bad lines)", r.file_name, r.line_no, r.reason, r.column_name or "", r.bad_lines)


def load_files(spark, folder: str, store: str) -> str:
    portal.load_portal_files(spark, folder, store)
    log_rejected(spark, store)
    return store


def refresh_from_files(spark, folder: str, store: str) -> str:
    path = portal.refresh_from_files(spark, folder, store)
    log_rejected(spark, store)
    return path


def publish_tables(spark, tables: str, store: str) -> str:
    t = PortalTables(spark, tables)
    portal.publish_portal_tables(t.user_logs, t.departments, store)
    return store


# What each command runs and which argument names its input.
COMMANDS = {"build-mart": (build, "tables"), "refresh-mart": (refresh, "tables"), "publish-tables": (publish_tables, "tables"),
            "load-files": (load_files, "folder"), "refresh-from-files": (refresh_from_files, "folder")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursepulse")
    parser.add_argument("command", choices=list(COMMANDS))
    parser.add_argument("--tables", help="folder of the portal tables")
    parser.add_argument("--folder", help="folder of .csv files")
    parser.add_argument("--target", required=True)
    parser.add_argument("--retries", type=int, default=1)
    parser.add_argument("--retry-delay", type=float, default=300.0)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    action, source = COMMANDS[args.command]
    if not getattr(args, source):
        parser.error(f"{args.command} needs --{source}")
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"coursepulse-{args.command}", master=args.master)
    for attempt in range(args.retries + 1):
        try:
            path = action(spark, getattr(args, source), args.target)
            log.info("published %s", path)
            return 0
        except Exception:
            log.exception("%s failed (attempt %d)", args.command, attempt + 1)
            if attempt < args.retries:
                time.sleep(args.retry_delay)
    return 1


if __name__ == "__main__":
    sys.exit(main())
