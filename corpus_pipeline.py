"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept, written as Parquet on shared
storage, so a failed run can be resumed from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm import jobs
from coursepulse.llm.decontamination import remove_contaminated
from coursepulse.llm.line_dedup import drop_repeated_lines
from coursepulse.llm.packing import packed_sequences
from coursepulse.llm.storage import new_shared_folder, read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jobs.kept_by_quality(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jobs.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packed_sequences(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_shared_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
