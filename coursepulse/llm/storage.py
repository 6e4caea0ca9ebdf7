"""Reading the corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.session import ensure_checkpoint_dir, shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows go to the folder in ``spark.checkpoint.dir``, which every
    executor shares, so a lost executor costs no recomputation. Spark removes
    the files with the DataFrame when its cleaner is set to.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_small(settled: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a settled table of narrow rows for broadcast if it is short.

    A longer one is joined by shuffle. Counting reads the stored rows only.
    """
    return F.broadcast(settled) if settled.limit(most_rows + 1).count() <= most_rows else settled


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name on shared storage."""
    return os.path.join(shared_root(spark), "corpus", f"{purpose}-{uuid.uuid4().hex}")
