"""The tries of conversation prefixes, with totals of every subtree.

Conversations that start with the same turns share the nodes of these turns. A
node is named by the smallest conversation that passes through it and its depth,
so ``(conv_id, depth)`` rows also lead from a node to each of its ancestors.

Subtree totals come from centroid decomposition of the parent edges. Every
round cuts each component at the deepest node with half of the component's
turns below it, sums the part below and adds that sum to the nodes on the path
from the cut to the component's top. Parts halve, so a trie with ``n`` turns
takes ``log2(n)`` rounds however deep it is, and no subtree is ever gathered.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle

_NODE = ["conv_id", "depth"]
# Characters of an id list that travel as one row.
_CHUNK = 1 << 20


def numbered_turns(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with turns numbered from 1 and NULL roles and texts empty.

    NULL turns come first; rows of one turn follow each other by role and text.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    filled = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("turn", F.row_number().over(order))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, turns`` and a 128-bit key of every prefix, the empty one included.

    The key joins hashes of place and turn by exclusive or. Texts stay where
    they are read; their hashes and lengths travel.
    """
    hashed = turns.select("conv_id", F.col("turn").alias("depth"), F.char_length("text").alias("length"),
                          F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64(F.lit("second"), "text", "role", "turn").alias("b"))
    whole = Window.partitionBy("conv_id")
    upto = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select("conv_id", "depth", "length", F.bit_xor("a").over(upto).alias("a"), F.bit_xor("b").over(upto).alias("b"))
    sizes = hashed.groupBy("conv_id").agg(F.count("*").cast("int").alias("turns"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    sizes = ids.join(sizes, "conv_id", "full").select("conv_id", F.coalesce("turns", F.lit(0)).alias("turns"))
    tops = sizes.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "turns")
    return running.join(sizes, "conv_id").select(*tops.columns).unionByName(tops)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids per node, ascending and joined by commas.

    Sorted ranges of ids become long texts in parallel first, so that the one
    task that must read a popular node's list in order reads few rows.
    """
    def chunks(batches):
        node, ids, size = None, [], 0

        def row():
            return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "first": ids[0], "text": ",".join(map(str, ids))}], schema)
        schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("first", pa.int64()), ("text", pa.string())])
        for batch in batches:
            table = batch.to_pydict()
            out = []
            for key, member in zip(zip(table["conv_id"], table["depth"]), table["member"]):
                if ids and (key != node or size > _CHUNK):
                    out.append(row())
                    ids, size = [], 0
                node, size = key, size + 12
                ids.append(member)
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
        if ids:
            yield row()

    def digests(batches):
        node, digest = None, None
        for batch in batches:
            table = batch.to_pydict()
            done = []
            for key, text in zip(zip(table["conv_id"], table["depth"]), table["text"]):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.int32(), pa.string()))], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int32()), pa.array([digest.hexdigest()])], names)
    names = ["conv_id", "depth", "ends_sha256"]
    ranges = ends.repartitionByRange("conv_id", "depth", "member").sortWithinPartitions("conv_id", "depth", "member")
    texts = ranges.mapInArrow(chunks, "conv_id long, depth int, first long, text string")
    return texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digests, "conv_id long, depth int, ends_sha256 string")


def subtree_totals(nodes: DataFrame, ancestors: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth`` of every node and the sum of each value over its subtree.

    ``nodes`` holds ``conv_id, depth, below`` and the values; ``below`` counts
    the turns of all conversations in the subtree. ``ancestors`` holds
    ``conv_id, depth, owner``: the node at ``depth`` above any deeper node of
    ``conv_id`` is ``(owner, depth)``. All nodes hang from one at depth 0.
    """
    sums = [F.sum(v).alias(v) for v in values]
    top = ancestors.where("depth = 0").select(F.col("owner").alias("top")).limit(1)
    parts = settle(nodes.join(F.broadcast(top)).select(*_NODE, "below", *values, "top", F.lit(0).alias("top_depth"),
                                                       *[F.lit(0).cast("long").alias(f"{v}_added") for v in values]))
    finished = []
    while True:
        component = ["top", "top_depth"]
        sizes = parts.groupBy(*component).agg(F.max("below").alias("size"))
        cuts = parts.join(sizes, component).where("2 * below >= size").groupBy(*component).agg(
            F.max(F.struct("depth", "conv_id", "below")).alias("cut")).select(
            *component, F.col("cut.conv_id").alias("cut"), F.col("cut.depth").alias("cut_depth"), F.col("cut.below").alias("cut_below"))
        placed = parts.join(cuts, component)
        # The node just below the cut on the way to a deeper node, if the cut is above that one at all.
        turn_off = ancestors.select("conv_id", F.col("depth").alias("_at"), F.col("owner").alias("branch"), "parent")
        placed = placed.withColumn("_at", F.when(F.col("depth") > F.col("cut_depth"), F.col("cut_depth") + 1)).join(turn_off, ["conv_id", "_at"], "left")
        is_cut = (F.col("conv_id") == F.col("cut")) & (F.col("depth") == F.col("cut_depth"))
        under = F.coalesce(F.col("parent") == F.col("cut"), F.lit(False))
        placed = settle(placed.select(*_NODE, "below", *values, *[f"{v}_added" for v in values], *component, "cut", "cut_depth", "cut_below",
                                      is_cut.alias("is_cut"), under.alias("under"), "branch"))
        cut_sums = placed.where("is_cut OR under").groupBy(*component, "cut", "cut_depth", "cut_below").agg(*sums)
        cut_sums = settle(cut_sums)
        # From the cut to the top of its component: every node gains the sum and loses the turns.
        path = cut_sums.withColumnRenamed("cut", "conv_id").join(ancestors.select("conv_id", "depth", "owner"), "conv_id") \
            .where("depth >= top_depth AND depth < cut_depth")
        gains = path.groupBy(F.col("owner").alias("conv_id"), "depth").agg(F.sum("cut_below").alias("_less"), *[F.sum(v).alias(f"_{v}") for v in values])
        done = placed.where("is_cut").select(*_NODE, *component, *[f"{v}_added" for v in values]).join(cut_sums.select(*component, *values), component)
        finished.append(done.select(*_NODE, *[(F.col(v) + F.col(f"{v}_added")).alias(v) for v in values]))
        rest = placed.where("NOT is_cut").join(gains, _NODE, "left")
        parts = settle(rest.select(
            *_NODE, (F.col("below") - F.coalesce("_less", F.lit(0))).alias("below"), *values,
            F.when(F.col("under"), F.col("branch")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("under"), F.col("cut_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            *[(F.col(f"{v}_added") + F.coalesce(f"_{v}", F.lit(0))).alias(f"{v}_added") for v in values]))
        if parts.isEmpty():
            break
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``messages`` holds ``conv_id, turn, role, text``. ``conversations`` adds
    ids of conversations that may have no turn. A node is a sequence of turns,
    equal in role and text. Returned are its smallest conversation ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` below it (itself, if childless), ``saved_tokens``: characters
    that the subtree stores once instead of once a conversation, and
    ``ends_sha256`` of the ids of conversations that end there. Without any
    conversation the result is empty. For the order of turns and NULLs see
    :func:`numbered_turns`.
    """
    turns = numbered_turns(messages)
    prefixes = settle(_prefixes(turns, turns if conversations is None else conversations.select("conv_id")))
    found = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.sum(F.col("turns") - F.col("depth") + 1).alias("below"),
        F.max("length").alias("length"))
    named = settle(found)
    if named.isEmpty():
        return named.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                                                      "saved_tokens long, ends_sha256 string")
    members = settle(prefixes.join(named.select("depth", "a", "b", "owner"), ["depth", "a", "b"]).select("conv_id", "depth", "owner", "turns"))
    # Only conversations that own a node are ever looked up.
    steps = members.join(named.select(F.col("owner").alias("conv_id")).distinct(), "conv_id", "left_semi")
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    steps = settle(steps.select("conv_id", "depth", "owner").join(above, ["conv_id", "depth"], "left"))
    nodes = named.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "below", "length").join(
        steps.where("conv_id = owner").select("conv_id", "depth", "parent"), _NODE)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = settle(nodes.join(children, _NODE, "left").select(
        *_NODE, "parent", "n_convs", "below", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")))
    totals = subtree_totals(nodes.select(*_NODE, "below", "n_leaves", "saved_tokens"), steps, ["n_leaves", "saved_tokens"])
    ends = _id_digests(members.where("depth = turns").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member")))
    rows = nodes.drop("n_leaves", "saved_tokens").join(totals, _NODE).join(ends, _NODE, "left")
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                       "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
