"""Stored tables as immutable, versioned snapshots.

Parquet tables cannot be updated in place, and a job cannot overwrite a
table it is reading. A stored table is therefore a folder of versions
``<root>/v=<n>``; a writer produces the next version completely and only
then marks it committed. Readers take the newest committed version, so a
failed run never exposes a partial table and the previous one stays
readable.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schemas import MART

_COMMIT_MARK = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            mark = jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMIT_MARK)
            if fs.exists(mark):
                versions.append(int(name[2:]))
    return sorted(versions)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the entries of ``path`` that start with it."""
    fs, folder, _ = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return [name[len(prefix):] for name in names if name.startswith(prefix)]


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1]}" if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def all_versions(spark: SparkSession, root: str, part: str) -> list[str]:
    """Folder ``part`` of every committed version, for tables that grow version by version."""
    return [f"{root.rstrip('/')}/v={n}/{part}" for n in committed_versions(spark, root)]


def new_version(spark: SparkSession, root: str) -> str:
    """The folder for the next version: one past the newest committed one."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1] + 1 if versions else 1}"


def commit(spark: SparkSession, path: str, note: str = "") -> None:
    """Make a completely written version visible; ``note`` is kept with it."""
    fs, _, jvm = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMMIT_MARK}"), True)
    out.write(bytearray(json.dumps({"at": _dt.datetime.now(_dt.UTC).isoformat(), "note": note}).encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The note that a version was committed with."""
    fs, _, jvm = _fs(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMMIT_MARK}"))
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)["note"]


def publish(df: DataFrame, root: str, version: int | None = None, note: str = "") -> str:
    """Write ``df`` as a new version below ``root`` and commit it.

    Creates the folder if absent. The version number defaults to one past the
    newest committed one; a given number is rewritten whole, which makes a
    replayed write idempotent.
    """
    spark = df.sparkSession
    target = new_version(spark, root) if version is None else f"{root.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(target)
    commit(spark, target, note)
    return target


def publish_mart(mart: DataFrame, root: str, note: str = "") -> str:
    """Store a mart snapshot in the declared 19-column layout."""
    ordered = mart.select([mart[f.name].cast(f.dataType).alias(f.name) for f in MART.fields])
    return publish(ordered, root, note=note)
