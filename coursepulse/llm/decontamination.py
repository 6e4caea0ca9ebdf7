"""Finding benchmark items inside documents by greedy string tiling.

A benchmark item can be copied in one piece or in several pieces in another
order. Runs of ``seed`` words that a document shares with an item are joined
on their running hashes; then, for each document and item, the longest match
that overlaps no earlier one is marked again and again, as long as it has
``seed`` words. The share of the item's words that were marked decides.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.bitmaps import bitmap_of, held
from coursepulse.llm.storage import settle
from coursepulse.llm.words import hash_shingles, hash_words, slices


def _seeds(texts: DataFrame, seed: int, bitmap=None) -> DataFrame:
    """``id, seed, place, n_words`` of the word runs of every text, or of those in ``bitmap``."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"))
            codes, first = hash_shingles(words, seed)
            counts = np.diff(words.first)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            keep = counts[owner] >= seed
            if shared.value is not None:
                keep &= held(shared.value, codes)
            keep = np.flatnonzero(keep)
            owner = owner[keep]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(codes[keep].view(np.int64)),
                 pa.array((keep - first[owner]).astype(np.int32)), pa.array(counts[owner].astype(np.int32))],
                ["id", "seed", "place", "n_words"])
    return texts.mapInArrow(run, "id long, seed long, place int, n_words int")


def tile(matches: list[tuple[int, int]], seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document word, item word, words)`` from matching seeds.

    ``matches`` holds the word positions ``(document, item)`` at which both
    share ``seed`` words. The longest match goes first; ties go to the
    earliest place in the document, then in the item.
    """
    runs: list[tuple[int, int, int]] = []
    diagonal = None
    for at, of in sorted(matches, key=lambda m: (m[0] - m[1], m[0])):
        if diagonal == at - of and at == runs[-1][1] - runs[-1][0] - seed + 1:
            runs[-1] = (runs[-1][0] - 1, *runs[-1][1:])
        else:
            runs.append((-seed, at, of))
        diagonal = at - of
    heapq.heapify(runs)
    taken_at: set[int] = set()
    taken_of: set[int] = set()
    tiles = []
    while runs:
        length, at, of = heapq.heappop(runs)
        free = [at + i not in taken_at and of + i not in taken_of for i in range(-length)]
        if all(free):
            tiles.append((at, of, -length))
            taken_at.update(range(at, at - length))
            taken_of.update(range(of, of - length))
            continue
        begin = 0
        for i, is_free in enumerate([*free, False]):
            if not is_free:
                if i - begin >= seed:
                    heapq.heappush(runs, (begin - i, at + begin, of + begin))
                begin = i + 1
    return sorted(tiles)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                       seed: int = 3, percent: int = 60) -> DataFrame:
    """Documents that hold at least ``percent`` of a benchmark item's words.

    One row per document id and item: ``coverage`` is the share of the item's
    words in tiles, ``tiles`` their places ``(at, item_at, words)`` in words.
    Letter case A-Z is ignored. Items and documents of fewer than ``seed``
    words, NULL texts and NULL ids match nothing. Rows that repeat an id
    count as one text each with the same id, and only repeat their tiles.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).where("id IS NOT NULL")
    item_seeds = settle(_seeds(items, seed).select(F.col("id").alias("item_id"), "seed", F.col("place").alias("of"), "n_words").distinct())
    found = _seeds(docs, seed, bitmap_of(item_seeds, "seed")).select("id", "seed", "place")
    pairs = (found.join(item_seeds, "seed").groupBy("id", "item_id", "n_words")
             .agg(F.collect_set(F.struct("place", "of")).alias("matches")))

    def run(batches):
        for batch in batches:
            rows = batch.to_pydict()
            tiles = [tile([(m["place"], m["of"]) for m in ms], seed) for ms in rows["matches"]]
            cover = [sum(t[2] for t in ts) / n for ts, n in zip(tiles, rows["n_words"])]
            kept = [i for i, c in enumerate(cover) if 100 * c >= percent]
            yield pa.RecordBatch.from_pylist(
                [{"id": rows["id"][i], "item_id": rows["item_id"][i], "coverage": cover[i],
                  "tiles": [dict(zip(("at", "item_at", "words"), t)) for t in tiles[i]]} for i in kept],
                pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                           ("tiles", pa.list_(pa.struct([(c, pa.int32()) for c in ("at", "item_at", "words")])))]))
    return pairs.mapInArrow(run, "id long, item_id long, coverage double, tiles array<struct<at:int,item_at:int,words:int>>") \
        .withColumnRenamed("id", id_column)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item (see above).

    Rows are judged by their texts, so repeated and missing ids do not matter.
    NULL texts stay, and an empty benchmark removes nothing.
    """
    key = F.xxhash64(text_column)
    texts = documents.select(key.alias("_text_key"), F.col(text_column).alias("text"))
    leaks = benchmark_overlaps(texts, benchmark, "_text_key", "text", **options).select("_text_key").distinct()
    return documents.join(leaks, key == F.col("_text_key"), "left_anti")
