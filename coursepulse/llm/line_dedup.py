"""Dropping repeated lines across documents, near copies included.

Lines are compared by their character shingles: ``width`` characters from
every position, so lines without spaces count in full too. Each distinct line gets a MinHash signature, bands of
which propose pairs; exact Jaccard similarity confirms them, and union-find
joins confirmed pairs to groups. Only the first line of a group stays.

Shingles are hashed with numpy inside the tasks; Spark groups, joins and
shuffles. One hash per shingle serves the whole signature: its upper bits name
a slot, and the least hash of a slot is a MinHash value (one-permutation
hashing). A short line leaves slots empty; these borrow from slots drawn at
random, else neighbours would repeat one value and the bands would fail
together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import sent_if_small, settle
from coursepulse.llm.words import mix, slices

# Slots that an empty one tries to borrow from; with half of all slots filled, one in 256 finds none.
_LENDERS = 8
# Rounds in which the lines of a band meet one of them, before those still apart are compared in pairs.
_HUB_PASSES = 3
_BYTES_AT_ONCE = 2 << 20
_NO_HASH = np.uint64(2**64 - 1)


def line_shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width`` characters from each position, and each line's range of them.

    The last shingles of a line are shorter.
    """
    column = lines.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(starts, offsets - offsets[0])
    # A character's number is made of its one to four bytes.
    sizes = np.diff(starts, append=len(data))
    codes = data[starts].astype(np.uint64)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        codes[longer] |= data[starts[longer] + i].astype(np.uint64) << np.uint64(8 * i)
    codes = np.concatenate((mix(codes + np.uint64(1)), np.zeros(width, np.uint64)))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes += codes[i:len(starts) + i] * weights[i] * (left > i)
    return mix(hashes), first


def band_hashes(hashes: np.ndarray, first: np.ndarray, bands: int, rows_per_band: int) -> np.ndarray:
    """One hash per set and band of MinHash values; set ``i`` owns ``hashes[first[i]:first[i + 1]]``, at least one."""
    sets, bits = len(first) - 1, (bands * rows_per_band).bit_length()
    slots = 1 << bits
    own = np.full(sets * slots, _NO_HASH)
    np.minimum.at(own, np.repeat(np.arange(sets) * slots, np.diff(first)) + (hashes >> np.uint64(64 - bits)).astype(np.int64), hashes)
    own = own.reshape(sets, slots)
    # The lenders of a slot are the same for every line.
    lenders = np.random.default_rng(slots).permuted(np.tile(np.arange(slots), (slots, 1)), axis=1)[:, :_LENDERS]
    values = own
    for lender in lenders.T:
        values = np.where(values == _NO_HASH, own[:, lender], values)
    values = np.where(values == _NO_HASH, own.min(axis=1, keepdims=True), values)
    weights = mix(np.arange(1, rows_per_band + 1, dtype=np.uint64)) | np.uint64(1)
    total = sum(mix(values[:, r * bands:(r + 1) * bands]) * weights[r] for r in range(rows_per_band))
    return mix(total + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _signed(lines: DataFrame, width: int, bands: int, rows_per_band: int) -> DataFrame:
    """``key, n, band_0, ...`` of the distinct lines of every batch; ``n`` counts their copies."""
    names = ["key", "n", *[f"band_{b}" for b in range(bands)]]

    def run(batches):
        for batch in slices(batches, "line", _BYTES_AT_ONCE):
            keys, at, copies = np.unique(batch.column("key").to_numpy(), return_index=True, return_counts=True)
            found = band_hashes(*line_shingles(batch.column("line").take(pa.array(at)), width), bands, rows_per_band)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(copies), *[pa.array(found[:, b]) for b in range(bands)]], names)
    return lines.select("key", "line").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _sets(lines: pa.Array, width: int) -> list[np.ndarray]:
    hashes, first = line_shingles(lines, width)
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``key, set`` of every line of ``texts``."""
    def run(batches):
        for batch in slices(batches, "line", _BYTES_AT_ONCE):
            sets = _sets(batch.column("line"), width)
            flat = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), flat], ["key", "set"])
    return texts.select("key", "line").mapInArrow(run, "key long, set array<long>")


def _alike(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose lines ``a_line, b_line`` are similar enough."""
    def run(batches):
        for batch in slices(batches, "a_line", _BYTES_AT_ONCE):
            kept = []
            for a, b in zip(_sets(batch.column("a_line"), width), _sets(batch.column("b_line"), width)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return pairs.select("a", "b", "a_line", "b_line").mapInArrow(run, "a long, b long")


def _lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"),
                            F.posexplode(F.split(text_column, "\n")).alias("at", "line"))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``key, n, place, shingle``: the rarest of the ``n`` shingles of each ``set``, without those of one set only.

    Two sets of a similarity of at least ``percent`` / 100 always share one.
    ``place`` counts the rarer shingles of the set.
    """
    each = sets.select("key", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("sets"))
    ranked = each.join(counts, "shingle").groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return (ranked.select("key", "n", F.posexplode(F.slice("ranked", F.lit(1), reach.cast("int"))).alias("place", "rare"))
            .where("rare.sets > 1").select("key", "n", "place", "rare.shingle"))


def repeated_lines(documents: DataFrame, id_column: str, text_column: str, min_chars: int, width: int,
                   bands: int, rows_per_band: int, percent: int) -> DataFrame:
    """``line_key, component`` of every line with an equal or near copy."""
    lines = _lines(documents, id_column, text_column).where(F.length(F.trim("line")) >= min_chars).withColumn("key", F.xxhash64("line"))
    # One number per band keeps copies of a line in a hash aggregate before the shuffle.
    distinct = settle(_signed(lines, width, bands, rows_per_band).groupBy("key").agg(
        F.sum("n").alias("n"), *[F.any_value(f"band_{b}").alias(f"band_{b}") for b in range(bands)]))
    banded = distinct.select("key", F.explode(F.array(*[f"band_{b}" for b in range(bands)])).alias("band")).repartition("band")
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = settle(banded.join(sizes, "band"))
    candidates = sent_if_small(settle(shared.select("key").distinct()))
    texts = settle(lines.select("key", "line").join(candidates, "key", "left_semi").dropDuplicates(["key"]))

    def similar(pairs: DataFrame) -> DataFrame:
        # Lines travel, not their sets of hashes, which are eight times as long.
        both = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
        # Short rows, much work: keep them from being packed into few tasks by their size.
        tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return settle(_alike(both.repartition(tasks), width, percent))

    # In every band all lines meet one, that which shares its bands with most others. It is then done with,
    # and a band whose other lines are all linked, or just one, is too.
    central = shared.groupBy("key").agg(F.sum("size").alias("weight"))
    left = settle(shared.join(central, "key").select("band", "key", "weight", F.col("key").alias("part")))
    links = None
    for _ in range(_HUB_PASSES):
        hubs = left.groupBy("band").agg(F.max(F.struct("weight", "key", "part")).alias("hub")).select("band", F.col("hub.key").alias("hub"), F.col("hub.part").alias("hub_part"))
        met = left.join(hubs, "band").where("key <> hub")
        new = similar(met.where("part <> hub_part").select(F.least("hub", "key").alias("a"), F.greatest("hub", "key").alias("b")).distinct())
        links = new if links is None else links.unionByName(new)
        parts = connected_components(links).toDF("key", "component")
        labelled = settle(met.select("band", "key", "weight").join(parts, "key", "left").select("band", "key", "weight", F.coalesce("component", "key").alias("part")))
        mixed = labelled.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("band")
        left = settle(labelled.join(mixed, "band", "left_semi"))
    # What is left are pairs of a band that are still apart; they must share one of their rarest shingles.
    sizes = left.groupBy("band", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "part")).alias("main")).select("band", F.col("main.part").alias("main_part"))
    shingles = _shingle_sets(texts.join(left.select("key").distinct(), "key", "left_semi"), width)
    open_lines = settle(left.join(main, "band").join(rare_shingles(settle(shingles), percent), "key"))
    other = open_lines.select("band", "shingle", F.col("key").alias("other"), F.col("part").alias("other_part"),
                              F.col("n").alias("other_n"), F.col("place").alias("other_place"))
    # Sets that first meet at this shingle have at most this much in common.
    admitted = (F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place")).cast("long") * (100 + percent)
                >= percent * (F.col("n") + F.col("other_n")))
    apart = (open_lines.where("part <> main_part").join(other, ["band", "shingle"]).where("part <> other_part")
             .where("other_part = main_part OR key < other").where(admitted))
    links = links.unionByName(similar(apart.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()))
    groups = connected_components(links)
    copied = distinct.where("n > 1").select(F.col("key").alias("node"))
    return copied.join(groups, "node", "full").select(F.col("node").alias("line_key"), F.coalesce("component", "node").alias("component"))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40,
                        width: int = 8, bands: int = 12, rows_per_band: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with repeated lines removed from their texts.

    A line is removed when an equal line, or one linked to it by character
    similarity of at least ``percent`` / 100, stands earlier: in a document
    with a smaller id, or higher up in the same one. Lines shorter than
    ``min_chars`` characters always stay, as do NULL and empty texts. A
    document may become empty. ``n_chars``, if there, follows the new text.
    Rows that repeat an id are ordered by their texts' hashes; of rows equal in
    id and text, all keep the same lines. Rows without an id come first.
    """
    repeats = settle(repeated_lines(documents, id_column, text_column, min_chars, width, bands, rows_per_band, percent))
    own = _lines(documents, id_column, text_column).where(F.length(F.trim("line")) >= min_chars)
    place = F.struct("id", "text_key", "at")
    places = settle(own.withColumn("line_key", F.xxhash64("line")).join(sent_if_small(repeats), "line_key").select("component", place.alias("place")))
    kept = settle(places.groupBy("component").agg(F.min("place").alias("kept")))
    doomed = settle(places.join(sent_if_small(kept), "component").where(~F.col("place").eqNullSafe(F.col("kept"))).select("place.*"))
    dropped = doomed.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key")).agg(F.collect_set("at").alias("_dropped"))
    # Few dropped lines are also few documents with short lists.
    few = doomed.limit(1_000_001).count() <= 1_000_000
    same_row = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_text_key"))
    joined = documents.join(F.broadcast(dropped) if few else dropped, same_row, "left")
    lines = F.split(text_column, "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col(text_column)).otherwise(left)
    changed = {text_column: text} | ({"n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in documents.columns])
