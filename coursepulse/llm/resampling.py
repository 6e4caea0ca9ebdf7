"""Drawing documents so that they resemble a target collection.

A document's weight is the mean gain of its words and word pairs: how much more
often their hash bucket occurs in the target than in all documents. The sum
behind it is bit-sliced. A document's bucket counts become planes of one bit a
bucket, as do the signed gains; plane against plane, the number of common bits
times a power of two adds up to the exact sum. Random noise of a fixed seed
turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.checksums import pair_checksums, word_checksums
from coursepulse.llm.storage import settle
from coursepulse.llm.words import slices

BUCKETS = 10_000
_DOCUMENTS_AT_ONCE = 256
# Bits that a plane keeps for a document: one a bucket, filled up to whole words.
_WIDTH = -(-BUCKETS // 64) * 64

# Letters, digits and everything beyond ASCII make words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[0x30:0x3A] = _IN_WORD[0x61:0x7B] = _IN_WORD[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text position of every word and pair of neighbouring words, and words per text.

    A-Z count as a-z. A bucket is the CRC-32 of the feature's UTF-8 bytes,
    words joined by a space, modulo ``BUCKETS``. NULL texts have no words.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = _LOWER[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))[:len(data)]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False]))[:len(data)])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    words = np.bincount(text, minlength=len(column))
    single = word_checksums(data, start, end)
    first = np.flatnonzero(text[:-1] == text[1:])
    pairs = pair_checksums(data, start, end, single, first)
    return np.concatenate((single, pairs)) % np.uint32(BUCKETS), np.concatenate((text, text[first])), words


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """Features per bucket over all texts; each task sends one count a bucket."""
    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(feature_buckets(batch.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    counts = texts.select(F.col(column).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of a bucket's smoothed shares in target and documents, rounded down."""
    size, aim = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.floor(1000 * np.log((target + 1.0) * size / ((documents + 1.0) * aim))).astype(np.int64)


def bit_planes(cells: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bit of the ``values``: the rows that have it, and their planes of 64 buckets a word.

    ``cells`` are row numbers times ``_WIDTH`` plus the bucket; values not listed are 0.
    """
    for bit in range(int(values.max(initial=0)).bit_length()):
        held = cells[values >> bit & 1 == 1]
        rows, place = np.unique(held // _WIDTH, return_inverse=True)
        bits = np.zeros(len(rows) * _WIDTH, np.uint8)
        bits[place * _WIDTH + held % _WIDTH] = 1
        yield rows, np.packbits(bits).view(np.uint64).reshape(len(rows), _WIDTH // 64)


def gain_sums(cells: np.ndarray, counts: np.ndarray, rows: int, gains: np.ndarray) -> np.ndarray:
    """Each row's sum of counts times gains, from the common bits of their planes."""
    total, buckets = np.zeros(rows, np.int64), np.arange(len(gains))
    signed = [(sign, list(bit_planes(buckets, np.maximum(sign * gains, 0)))) for sign in (1, -1)]
    for i, (held, ours) in enumerate(bit_planes(cells, counts)):
        for sign, planes in signed:
            for j, (there, theirs) in enumerate(planes):
                if len(there):
                    total[held] += sign * (np.bitwise_count(ours & theirs).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def document_weights(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every document; no feature gives weight 0."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches):
        for large in slices(batches, "text"):
            for a in range(0, large.num_rows, _DOCUMENTS_AT_ONCE):
                batch = large.slice(a, _DOCUMENTS_AT_ONCE)
                bucket, text, words = feature_buckets(batch.column("text"))
                cells, counts = np.unique(text * _WIDTH + bucket, return_counts=True)
                features = np.bincount(text, minlength=batch.num_rows)
                weight = gain_sums(cells, counts, batch.num_rows, gains) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words), pa.array(features), pa.array(weight)],
                                                 ["id", "n_words", "n_features", "weight"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_column)


def ranked_by_score(scored: DataFrame, id_column: str, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of ``scored(id, score)``, ties to the smaller id.

    Scores are whole numbers in a narrow range, so their histogram is short.
    Rows are only sorted among equal scores, which random noise keeps few.
    """
    sizes = scored.groupBy("score").agg(F.count("*").alias("_n"))
    sizes = sizes.select("score", (F.sum("_n").over(Window.orderBy(F.desc("score"))) - F.col("_n")).alias("_before"),
                         F.sum("_n").over(Window.partitionBy()).alias("_all"))
    within = F.row_number().over(Window.partitionBy("score").orderBy(id_column))
    place = scored.join(sizes, "score").withColumn("rank", F.col("_before") + within)
    return place.where(F.col("rank") <= F.floor(F.lit(percent) * F.col("_all") / 100)).drop("_before", "_all")


def resampling_scores(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, min_words: int = 20,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_features, weight, score, rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` are drawn
    and carry a rank from 1; others have none. The same seed and id give the
    same noise. NULL and empty texts weigh 0. NULL ids share the noise of an
    empty id; rows that repeat an id are scored and drawn one by one. Empty
    tables give an empty result or, as target, an even one.
    """
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, text_column))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    weighed = document_weights(documents, gains, id_column, text_column)
    scored = settle(weighed.withColumn("score", F.col("weight") + noise).withColumn("_row", F.monotonically_increasing_id()))
    drawn = ranked_by_score(scored.where(F.col("n_words") >= min_words).select(id_column, "_row", "score"), id_column, percent)
    return scored.join(drawn.select("_row", "rank"), "_row", "left").select(id_column, "n_features", "weight", "score", "rank")


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", **choices) -> DataFrame:
    """The drawn documents themselves, all their columns kept; ids must be unique and filled."""
    drawn = resampling_scores(documents, target, id_column=id_column, **choices).where("rank IS NOT NULL")
    return documents.join(drawn.select(id_column), id_column, "left_semi")
