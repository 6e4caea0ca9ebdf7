"""Reading the portal tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` below a folder. Columns are selected by
name in declared order, so a job sees the same layout whatever the files add,
and only the columns a job uses reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas

# The portal tables a folder may hold.
PORTAL_TABLES = ("user_logs", "user_logs_csv", "user_logs_legacy", "performance_snapshot",
                 "departments")

_DECLARED = {
    "user_logs": schemas.USER_LOGS,
    "user_logs_legacy": schemas.USER_LOGS_LEGACY,
    "user_logs_csv": schemas.EXPORT_LINES,
    "departments": schemas.DEPARTMENTS,
    "performance_snapshot": schemas.MART,
}


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read one Parquet table; a known table is cast to its declared schema."""
    df = spark.read.parquet(path)
    declared = _DECLARED.get(name or "")
    if declared is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class PortalTables:
    """Lazy accessors for the portal tables stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def user_logs(self) -> DataFrame:
        return self.read("user_logs")

    @cached_property
    def user_logs_legacy(self) -> DataFrame:
        return self.read("user_logs_legacy")

    @cached_property
    def user_logs_csv(self) -> DataFrame:
        return self.read("user_logs_csv")

    @cached_property
    def departments(self) -> DataFrame:
        return self.read("departments")

    @cached_property
    def performance_snapshot(self) -> DataFrame:
        return self.read("performance_snapshot")

    def register_views(self, names: tuple[str, ...] = PORTAL_TABLES) -> list[str]:
        """Register the tables as temporary views for SQL; returns the names."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return list(names)
