"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces that fit a sequence, dealt at random to shards
of a few thousand pieces, and packed within each shard: longest first, into
the fullest sequence that still has room and holds neither a piece of the same
source nor one of the same duplicate cluster. Dealing at random spreads a
large source or cluster over all shards, and more documents mean more shards,
not larger ones.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.words import hash_words, mix, slices

_PIECES_PER_SHARD = 4096
_PIECE = "id long, source string, cluster long, piece int, start int, n_words int, text string"


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The sequence of each piece; ``sources`` and ``clusters`` are bitmaps of one bit, or 0.

    Open sequences are kept in order of the room they have left. The search
    starts at the first with enough room and goes on until neither bitmap of
    a sequence conflicts.
    """
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source, cluster = sources[i], clusters[i]
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held)
            held.append((0, 0))
        held[number] = (held[number][0] | source, held[number][1] | cluster)
        insort(room, (left - lengths[i], number))
        placed[i] = number
    return placed


def _bits(values: list) -> list[int]:
    order: dict = {}
    return [0 if v is None else 1 << order.setdefault(v, len(order)) for v in values]


def _pieces(documents: DataFrame, id_column: str, text_column: str, source_column: str, cluster_column: str | None,
            capacity: int, with_text: bool) -> DataFrame:
    given = F.col(cluster_column) if cluster_column else F.lit(None)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                            given.cast("long").alias("cluster"), F.col(text_column).alias("text"))

    def run(batches):
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"))
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()] if with_text else None
            begins = np.cumsum([0, *map(len, texts)]) if with_text else None
            out = []
            for d, (key, source, cluster) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("id", "source", "cluster")])):
                low, high = int(words.first[d]), int(words.first[d + 1])
                # Without a given cluster, equal word sequences form one; texts without words form none.
                own = words.code[low:high]
                if cluster is None and len(own):
                    cluster = int(mix(own + np.arange(len(own), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
                for piece, a in enumerate(range(low, max(high, low + 1), capacity)):
                    b = min(a + capacity, high)
                    text = texts[d][words.start[a] - begins[d]:words.end[b - 1] - begins[d]].decode() if with_text and b > a else None
                    out.append((key, source, cluster, piece, a - low, b - a, text))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
    schema = pa.schema([("id", pa.int64()), ("source", pa.string()), ("cluster", pa.int64()), ("piece", pa.int32()),
                        ("start", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
    return rows.mapInArrow(run, _PIECE)


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                   capacity: int = 2048, with_text: bool = False, cluster_column: str | None = None) -> DataFrame:
    """The place of every piece: ``sequence, offset, id, source, piece, start, n_words``.

    A sequence takes ``capacity`` words. Longer documents are cut into several
    pieces: ``start`` is a piece's first word in its document, ``offset`` its
    first word in the sequence. ``with_text`` adds the piece's text. Every row
    of ``documents`` is placed whole; a NULL, empty or blank text takes no
    room. A NULL source conflicts with nothing. ``cluster_column`` holds the
    number of each document's duplicate cluster; where it is NULL or not
    given, only documents with equal words form a cluster. Repeated rows conflict with
    each other by source and cluster.
    """
    pieces = _pieces(documents, id_column, text_column, source_column, cluster_column, capacity, with_text)
    # A document without words is still one piece.
    shards = max(1, -(-documents.count() // (_PIECES_PER_SHARD // 2)))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "start"), F.lit(shards)).cast("int"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("piece", "ascending")])
        lengths = table.column("n_words").to_pylist()
        numbers = best_fit(lengths, _bits(table.column("source").to_pylist()), _bits(table.column("cluster").to_pylist()), capacity)
        filled: dict[int, int] = {}
        offsets = []
        for number, length in zip(numbers, lengths):
            offsets.append(filled.get(number, 0))
            filled[number] = offsets[-1] + length
        shard = table.column("shard")[0].as_py()
        return pa.table([pa.array([(shard << 32) + n for n in numbers], pa.int64()), pa.array(offsets, pa.int32()),
                         *[table.column(c) for c in ("id", "source", "piece", "start", "n_words", "text")]],
                        names=["sequence", "offset", "id", "source", "piece", "start", "n_words", "text"])
    packed = dealt.groupBy("shard").applyInArrow(run, "sequence long, offset int, id long, source string, piece int, start int, n_words int, text string")
    packed = packed.withColumnRenamed("id", id_column)
    return packed if with_text else packed.drop("text")


def packed_sequences(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row per sequence: ``sequence, doc_ids, n_words, texts`` in order of place."""
    placed = pack_documents(documents, id_column, with_text=True, **options)
    part = F.struct("offset", F.col(id_column).alias("id"), "piece", "n_words", "text")
    rows = placed.groupBy("sequence").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum("n_words").alias("n_words"))
    return rows.select("sequence", F.col("parts.id").alias("doc_ids"), "n_words", F.col("parts.text").alias("texts"))
