"""Publishing stored tables under names that any user can query.

A named table is a view of its newest complete version. Readers look the view
up with every query, so they move to a new version at once; queries that run
at that moment finish on the version they began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.sources import snapshots


def point_to(spark: SparkSession, name: str, path: str) -> None:
    """Let ``namespace.table`` show the Parquet files at ``path``; creates what is absent."""
    namespace, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` AS SELECT * FROM parquet.`{path}`")


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Store all ``tables`` below ``root``, then switch their names to the new versions.

    If any of them fails, no name changes. Returns the new folder of each.
    """
    paths = {name: snapshots.publish(table, f"{root.rstrip('/')}/{name.replace('.', '/')}") for name, table in tables.items()}
    for name, path in paths.items():
        point_to(tables[name].sparkSession, name, path)
    return paths
