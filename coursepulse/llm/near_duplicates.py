"""Exact Jaccard join on word shingles by prefix filters under several token orders.

Two texts with Jaccard similarity of at least ``t`` share a shingle among the
first ``n - ceil(t * n) + 1`` shingles of each, whatever global order sorts
them. A pair is compared only if that holds under every order tried.

All orders put shingles of a single text first and shingles of many texts
last, and differ in how they break ties. Texts with enough shingles of their
own then offer nothing to the join, and a passage that thousands of texts
quote does not bring them together. The shingle counts behind the orders
cover every text and are kept as two bitmaps of a fixed size; should the
corpus outgrow them, the orders become less selective but stay global, so
the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.bitmaps import bitmap_of, held
from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import settle
from coursepulse.llm.words import hash_shingles, hash_words, mix, slices

# Shingles are counted by the upper half of their hash; neighbours share a bit.
_UPPER = np.uint64(32)
_SLOT_SHIFT = np.uint64(6)
_SLOTS = 1 << 26
# Shingles in more texts than this sort last.
_COMMON = 32
_ORDERS = 2
# Text per range of shingle hashes to count; a shingle stands for about six bytes, and counting it takes about thirty.
_BYTES_PER_TASK = 24_000_000
# Rounds in which the texts that share a shingle meet one of them, before those still apart are compared in pairs.
_HUB_PASSES = 3


def _distinct_shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Each batch, and for each of its texts the sorted distinct shingle hashes."""
    for batch in slices(batches, "text"):
        shingles, first = hash_shingles(hash_words(batch.column("text")), size)
        yield batch, [np.unique(shingles[first[d]:first[d + 1]]) for d in range(batch.num_rows)]


def _set_key(tokens: np.ndarray) -> int:
    return int(mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64))


def _shingle_bitmaps(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the shingles found in several texts, and in many texts.

    Tasks send the upper hash halves of their shingles packed by hash range;
    each range is counted on its own, and only its bits reach the driver.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, n_bytes // _BYTES_PER_TASK)

    def pack(batches):
        held: list[np.ndarray] = []
        count = 0

        def flush():
            values, repeats = np.unique(np.concatenate(held), return_counts=True)
            values = np.repeat(values, np.minimum(repeats, _COMMON + 1))
            edges = np.searchsorted(values, np.arange(parts + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(parts))
            blobs = [values[a:b].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])]
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blobs, pa.binary())],
                                              ["part", "tokens"])
        for _, sets in _distinct_shingles(batches, size):
            held.append(np.concatenate(sets) >> _UPPER)
            count += len(held[-1])
            if count > 2_000_000:
                yield flush()
                held, count = [], 0
        if held:
            yield flush()

    def count(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(part, []).append(np.frombuffer(blob.as_buffer(), np.uint32))
        for blobs in found.values():
            values, repeats = np.unique(np.concatenate(blobs), return_counts=True)
            slots = values >> np.uint32(_SLOT_SHIFT)
            if len(slots):
                low = int(slots[0]) // 8
                bits = []
                for least in (2, _COMMON + 1):
                    flags = np.zeros((int(slots[-1]) // 8 - low + 1) * 8, bool)
                    flags[slots[repeats >= least] - np.uint32(low * 8)] = True
                    bits.append(np.packbits(flags).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([low], pa.int64()), *[pa.array([b], pa.binary()) for b in bits]],
                                                 ["low", "repeated", "common"])

    packed = docs.mapInArrow(pack, "part int, tokens binary").repartition(parts, "part")
    bitmaps = np.zeros((2, _SLOTS // 8), np.uint8)
    # All ranges together have the fixed size of the bitmaps.
    for row in packed.mapInArrow(count, "low long, repeated binary, common binary").toArrow().to_pylist():
        for bitmap, own in zip(bitmaps, (row["repeated"], row["common"])):
            bitmap[row["low"]:row["low"] + len(own)] |= np.frombuffer(own, np.uint8)
    return bitmaps[0], bitmaps[1]


def _classes(tokens: np.ndarray, repeated: np.ndarray, common: np.ndarray) -> np.ndarray:
    """0: in one text only, 1: in several, 2: in many."""
    slot = (tokens >> (_UPPER + _SLOT_SHIFT)).astype(np.int64)
    mask = np.uint8(128) >> (slot % 8).astype(np.uint8)
    several, many = [(bitmap[slot // 8] & mask) > 0 for bitmap in (repeated, common)]
    return several.astype(np.uint64) + many


def _signed_sets(docs: DataFrame, size: int, percent: int, bitmaps) -> DataFrame:
    """``id, text_key, n, set_key, own, prefixes`` of every row; equal shingle sets have equal keys.

    ``own`` is the number of shingles that no other text has; they sort first.
    ``prefixes`` holds the rest of the prefix under every order, or nothing if
    the text can have no partner.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def run(batches):
        for batch, sets in _distinct_shingles(batches, size):
            keys, owns, held_lists, lengths, flat = [], [], [0], [0], [np.zeros(0, np.uint64)]
            for tokens in sets:
                n = len(tokens)
                reach = n - (percent * n + 99) // 100 + 1
                kind = _classes(tokens, *shared.value)
                own = int((kind == 0).sum())
                keys.append(_set_key(tokens))
                owns.append(own)
                if n and own < reach:
                    for order in range(_ORDERS):
                        tie = mix(tokens ^ np.uint64(order)) if order else tokens
                        rank = (kind << np.uint64(62)) | (tie >> np.uint64(2))
                        flat.append(tokens[np.argsort(rank, kind="stable")[own:reach]])
                        lengths.append(reach - own)
                held_lists.append(len(lengths) - 1)
            tokens = pa.ListArray.from_arrays(np.cumsum(lengths).astype(np.int32), np.concatenate(flat).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(owns, pa.int64()), pa.ListArray.from_arrays(np.array(held_lists, np.int32), tokens)],
                ["id", "text_key", "n", "set_key", "own", "prefixes"])
    return docs.mapInArrow(run, "id long, text_key long, n long, set_key long, own long, prefixes array<array<long>>")


def _similar_pairs(pairs: DataFrame, signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys that share prefix shingles under every order and whose sets are similar enough."""
    known = signed.select("set_key", "prefixes")
    met = pairs.join(known.toDF("a", "a_first"), "a").join(known.toDF("b", "b_first"), "b")
    for order in range(_ORDERS):
        met = met.where(F.arrays_overlap(F.get("a_first", F.lit(order)), F.get("b_first", F.lit(order))))
    pairs = settle(met.select("a", "b"))
    wanted = settle(signed.join(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), "set_key", "left_semi")
                    .select("set_key", "text_key"))

    # The bitmap leaves few texts to hash; the joins are exact.
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted, "text_key"))

    def run(batches):
        chosen = (b.filter(pa.array(held(shared.value, b.column("text_key").to_numpy().view(np.uint64)))) for b in batches)
        for _, sets in _distinct_shingles(chosen, size):
            tokens = [s.view(np.int64) for s in sets]
            flat = pa.ListArray.from_arrays(np.cumsum([0, *map(len, tokens)]).astype(np.int32), np.concatenate(tokens))
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()), flat], ["set_key", "tokens"])
    sets = docs.mapInArrow(run, "set_key long, tokens array<long>").join(wanted, "set_key", "left_semi")
    sets = settle(sets.dropDuplicates(["set_key"]))
    both = sets.toDF("a", "a_tokens").join(pairs, "a").join(sets.toDF("b", "b_tokens"), "b")
    shared_size = F.size(F.array_intersect("a_tokens", "b_tokens")).cast("long")
    union_size = F.size("a_tokens") + F.size("b_tokens") - shared_size
    return settle(both.where(100 * shared_size >= percent * union_size).select("a", "b"))


def ngram_jaccard_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, group_key, text_key`` of every row of ``documents``.

    Rows link when their sets of distinct ``size``-word shingles (A-Z lower
    case) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable by links, the row's own
    included. A text with fewer words is one shingle; a NULL or blank text
    has none and links with nothing. Ids are integers; rows with a NULL id
    return a NULL component unless their text links to a row with an id.
    ``group_key`` names the group also where ids repeat or are missing, and
    ``text_key``, the text's ``xxhash64``, tells rows of one id apart.

    In the first passes, the texts that share a prefix shingle all meet the
    least edited of them, which joins large groups of copies without all
    their pairs. It is then done with, and so are shingles whose texts are
    all connected. The last pass compares every remaining pair that the
    filters admit, so no connection between different texts is missed.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    rows = settle(_signed_sets(docs, size, percent, _shingle_bitmaps(docs, size)))
    filled = rows.where("n > 0")
    signed = settle(filled.where(F.size("prefixes") > 0).select("set_key", "text_key", "n", "own", "prefixes").dropDuplicates(["set_key"]))

    prefixes = (signed.select("set_key", "n", "own", F.posexplode("prefixes").alias("ord", "tokens"))
                .select("set_key", "n", "own", "ord", F.posexplode("tokens").alias("after", "token")))
    x = prefixes.select("ord", "token", F.col("set_key").alias("x"), F.col("n").alias("x_n"), (F.col("own") + F.col("after")).alias("x_place"), F.col("own").alias("x_own"))
    several = x.groupBy("ord", "token").agg(F.count("*").alias("c")).where("c > 1").select("ord", "token")
    left = settle(x.join(several, ["ord", "token"], "left_semi").withColumn("x_part", F.col("x")))

    # Sets that first meet at this shingle have at most this much in common.
    admitted = (F.least(F.col("x_n") - F.col("x_place"), F.col("y_n") - F.col("y_place")) * (100 + percent)
                >= percent * (F.col("x_n") + F.col("y_n")))
    pair = [F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")]
    links = None
    for _ in range(_HUB_PASSES):
        hubs = left.groupBy("ord", "token").agg(F.min(F.struct("x_own", "x", "x_n", "x_place", "x_part")).alias("hub")).select(
            "ord", "token", *[F.col(f"hub.{c}").alias(c.replace("x", "y", 1)) for c in ("x", "x_n", "x_place", "x_part")])
        met = left.join(hubs, ["ord", "token"]).where("x <> y")
        new = _similar_pairs(met.where("x_part <> y_part").where(admitted).select(*pair).distinct(), signed, docs, size, percent)
        links = new if links is None else links.unionByName(new)
        found = connected_components(links).toDF("x", "component")
        placed = settle(met.select(*[c for c in left.columns if c != "x_part"]).join(found, "x", "left")
                        .withColumn("x_part", F.coalesce("component", "x")).select(*left.columns))
        mixed = placed.groupBy("ord", "token").agg(F.min("x_part").alias("least"), F.max("x_part").alias("most")).where("least < most")
        left = settle(placed.join(mixed, ["ord", "token"], "left_semi"))
    main = (left.groupBy("ord", "token", "x_part").agg(F.count("*").alias("c")).groupBy("ord", "token")
            .agg(F.max(F.struct("c", "x_part")).alias("main")).select("ord", "token", F.col("main.x_part").alias("main")))
    open_rows = left.join(main, ["ord", "token"])
    other = left.select("ord", "token", *[F.col(c).alias(c.replace("x", "y", 1)) for c in ("x", "x_n", "x_place", "x_part")])
    apart = (open_rows.where("x_part <> main").join(other, ["ord", "token"])
             .where("x_part <> y_part AND (y_part = main OR x < y)").where(admitted))
    links = links.unionByName(_similar_pairs(apart.select(*pair).distinct(), signed, docs, size, percent))

    # Groups are those of texts, so rows of one id with different texts stay apart.
    joined = connected_components(links).toDF("set_key", "group_key")
    owners = filled.groupBy("set_key").agg(F.min("id").alias("id")).join(joined, "set_key", "left")
    owners = owners.select("set_key", "id", F.coalesce("group_key", "set_key").alias("group_key"))
    groups = owners.groupBy("group_key").agg(F.min("id").alias("component_id"))
    matched = filled.join(owners.join(groups, "group_key").drop("id"), "set_key")
    result = ["id", F.col("n").alias("n_shingles"), "component_id", "group_key", "text_key"]
    alone = rows.where("n = 0").withColumn("component_id", F.col("id")).withColumn("group_key", F.lit(None).cast("long"))
    return matched.select(*result).unionByName(alone.select(*result)).withColumnRenamed("id", id_column)
