"""Stored tables whose rows are replaced by key, in parts small enough to rewrite.

Rows lie in hash buckets of their key. A write replaces the buckets that it
touches and a short list says which write holds each bucket now. Readers follow
the newest complete list, so they see a write as a whole or not at all, and its
cost follows the buckets touched, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.relational import reuse
from coursepulse.sources import snapshots


class KeyedTable:
    """A table below ``root``, in parts by ``keys``.

    The number of parts is fixed by the first write: ``buckets``, or as many as
    a shuffle has partitions. Rows with NULL keys are stored like any other.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int | None = None):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        written = snapshots.latest_path(spark, f"{self.root}/lists")
        self.buckets = int(snapshots.read_note(spark, written) if written else buckets or spark.conf.get("spark.sql.shuffle.partitions"))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _places(self, before: int | None = None) -> dict[int, int]:
        """Which write holds each bucket, by the newest list (or the newest one older than ``before``)."""
        lists = [n for n in snapshots.committed_versions(self.spark, f"{self.root}/lists") if before is None or n < before]
        if not lists:
            return {}
        return {r.bucket: r.write for r in self.spark.read.parquet(f"{self.root}/lists/v={lists[-1]}").collect()}

    def version(self) -> int:
        """The number of the last complete write, 0 before the first."""
        return max(snapshots.committed_versions(self.spark, f"{self.root}/lists"), default=0)

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/rows/write={write}/bucket={bucket}" for bucket, write in sorted(places.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, since: int = 0) -> DataFrame | None:
        """All rows, or those of the buckets written after version ``since``; None if there are none."""
        return self._read({b: w for b, w in self._places().items() if w > since})

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], write: int | None = None) -> int:
        """Replace the buckets of ``changes`` by ``combine(stored rows, changes)``.

        ``combine`` must keep every row in its bucket and may be given None for
        rows never stored. Repeating a numbered ``write`` starts from the state
        before it, so it can be run again after a failure. Returns its number.
        """
        write = self.version() + 1 if write is None else write
        places = self._places(write)
        changes = reuse(changes.withColumn("bucket", self.bucket()))
        touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
        stored = self._read({b: w for b, w in places.items() if b in touched})
        rows = combine(stored, changes.drop("bucket")).withColumn("bucket", self.bucket())
        rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(
            f"{self.root}/rows/write={write}")
        held = snapshots.subfolders(self.spark, f"{self.root}/rows/write={write}", "bucket=")
        kept = {b: w for b, w in places.items() if b not in touched}
        listed = self.spark.createDataFrame(sorted((kept | {int(b): write for b in held}).items()), "bucket int, write long")
        snapshots.publish(listed.coalesce(1), f"{self.root}/lists", version=write, note=str(self.buckets))
        return write


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A ``combine`` that lets changed rows take the place of stored ones with the same key."""
    def combine(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        if stored is None:
            return changes
        return stored.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes)
    return combine
