"""Formatting the best branches of reply trees as training conversations.

Messages name the message they reply to. Repeated self-joins double the
distance that every message looks upwards, so a tree of depth ``d`` needs
``log2(d)`` joins. They give each leaf the score of its whole branch; the best
branches are then expanded into their messages over the same joins, and each
becomes one text with a mask of the parts to learn from.

A turn is written ``### role: text</turn>`` and a line feed. Inside roles and
texts a backslash stands before every backslash, ``#``, ``<`` and ``:``, so no
text can imitate a marker and reading a conversation back restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle

_ESCAPED = re.compile(r"([\\#<:])")
_ESCAPE = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.S)


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def format_turns(turns: Iterable[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation text and the character spans of the ``learn`` role's texts."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"### {_ESCAPED.sub(r'\\\1', role)}: ", _ESCAPED.sub(r"\\\1", text)
        if role == learn:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        length += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"not a conversation at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees.

    Every row replies to the one before it by turn; rows of the same turn
    follow each other by role and text, rows without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text") \
        .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, step, role, text`` of the best root-to-leaf paths.

    ``messages`` holds ``tree, node, parent, score, role, text``; a node id is
    unique in its tree. A message without a parent, or whose parent is missing,
    starts a branch. Branches rank by the sum of their scores (NULL counts 0),
    ties by the smaller leaf id. Replies that form a circle raise an error.
    """
    nodes = settle(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total")))
    parents = nodes.select("tree", F.col("node").alias("parent")).distinct()
    rooted = nodes.join(parents.withColumn("known", F.lit(True)), ["tree", "parent"], "left")
    state = settle(rooted.select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "total"))
    count, jumps = state.count(), []
    while not (links := state.where("up IS NOT NULL")).isEmpty():
        if 2 ** len(jumps) > count:
            raise ValueError("some messages reply to each other in a circle")
        jumps.append(links.select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        moved = links.join(above, ["tree", "up"]).select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        state = settle(moved.unionByName(state.where("up IS NULL")))
    leaves = state.join(nodes.select("tree", F.col("parent").alias("node")).distinct(), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    path = settle(leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", "node", F.lit(0).alias("below")))
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k], ["tree", "node"]).select("tree", "branch", F.col("up").alias("node"), (F.col("below") + 2 ** k).alias("below"))
        path = settle(path.unionByName(higher))
    return path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree", "branch", (-F.col("below")).alias("step"), "role", "text")


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """``tree, branch, text, learned`` with one row per chosen branch.

    ``learned`` lists the spans ``(start, end)``, in characters of ``text``, that
    hold the texts of the role ``learn``. NULL roles and texts count as empty.
    """
    turns = best_branches(messages, branches).groupBy("tree", "branch").agg(
        F.sort_array(F.collect_list(F.struct("step", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches):
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns], learn) for turns in batch.column("turns").to_pylist()]
            spans = pa.array([[dict(zip(("start", "end"), s)) for s in spans] for _, spans in made],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("branch"), pa.array([t for t, _ in made], pa.string()), spans],
                                             ["tree", "branch", "text", "learned"])
    return turns.mapInArrow(run, "tree long, branch int, text string, learned array<struct<start:int,end:int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts of formatted conversations, read back from the text.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text and line feed
    per turn), ``loss_chars, loss_sha256`` (of the texts under the mask,
    without escapes and joined by nothing) and ``formatted_chars``.
    """
    def run(batches):
        for batch in batches:
            out = []
            for tree, text, spans in zip(*(batch.column(c).to_pylist() for c in ("tree", "text", "learned"))):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((tree, len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), _sha256(learned), len(text)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select("tree", "text", "learned").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
