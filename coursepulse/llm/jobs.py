"""The corpus operators over a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules, resampling, token_counts, url_filters, vector_search, web_archives
from coursepulse.llm.storage import new_shared_folder, read_table, sent_if_small, settle

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
TOKENIZER = "word_bpe_49k.json"


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 words, near duplicates apart."""
    return packing.pack_documents(with_clusters(read_table(spark, tables_dir, "documents")), cluster_column="cluster")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 4-word shingles."""
    return near_duplicates.ngram_jaccard_groups(read_table(spark, tables_dir, "documents"), size=4, percent=85)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new archives on shared storage and read them back."""
    marked = web_archives.mark_revisits(read_table(spark, tables_dir, "pages"))
    return web_archives.read_archives(web_archives.write_archives(marked, new_shared_folder(spark, "pages")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the folder of tokenizers defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, url_filters.url_rules(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the places of its words."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest vectors, by inner product, of every fiftieth one."""
    return vector_search.nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score for a draw of a quarter that resembles the benchmark."""
    return resampling.resampling_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def kept_by_quality(documents: DataFrame) -> DataFrame:
    """``documents`` without those that the quality rules reject.

    Each row is judged by its own text and language, so rows that repeat an id
    or have none stay or go one by one. NULL and empty texts go.
    """
    # The constant keeps a NULL text apart from a NULL language.
    judged = F.xxhash64("text", F.lit(0), "lang")
    verdicts = quality_rules.quality_verdicts(documents.select(judged.alias("_judged"), "text", "lang"), "_judged")
    return documents.join(verdicts.where("NOT kept").select("_judged").distinct(), judged == F.col("_judged"), "left_anti")


def with_clusters(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with ``cluster``, the smallest id in their group of near duplicates.

    A text without words, and one of a group without ids, has its own id there.
    """
    groups = near_duplicates.ngram_jaccard_groups(documents, size=size, percent=percent)
    # All others are the first of their group, so few rows travel to the texts.
    later = settle(groups.where("n_shingles > 0 AND NOT doc_id <=> component_id").groupBy(F.col("text_key").alias("_later"))
                   .agg(F.min("component_id").alias("_first")))
    joined = documents.join(sent_if_small(later), F.xxhash64("text") == F.col("_later"), "left")
    return joined.select(*documents.columns, F.coalesce("_first", "doc_id").alias("cluster"))


def one_per_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row per group of near duplicates.

    The row of the smallest id stays; rows without an id come last, and among
    rows of one id the text's hash decides. Of rows equal in id and text, any
    one stays. Texts without words are in no group and all stay.
    """
    groups = near_duplicates.ngram_jaccard_groups(documents, size=size, percent=percent).where("n_shingles > 0")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key")
    members = settle(groups.select("group_key", place.alias("place")))
    first = members.groupBy("group_key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    several = settle(members.join(first, "group_key"))
    same_row = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_text_key"))

    def rows(places: DataFrame) -> DataFrame:
        return sent_if_small(settle(places.select(F.col("place.id").alias("_id"), F.col("place.text_key").alias("_text_key")).distinct()))
    # The first of each group may stand there several times itself.
    gone = rows(several)
    firsts = rows(several.where(F.col("place").eqNullSafe(F.col("first"))))
    once = documents.join(firsts, same_row, "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(gone, same_row, "left_anti").unionByName(once)
