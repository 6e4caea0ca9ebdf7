"""Prefix tries against a plain dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

from coursepulse.llm.prefix_tries import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items() if c is not None}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[turns[conv][:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted((convs[0], len(p), members[p[:-1]][0] if p else -1, len(convs), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in convs if turns[c] == p).encode()).hexdigest()) for p, convs in members.items())


def rows_of(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def test_equals_plain_prefixes(spark):
    # Turns made up for this test.
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        length = 90 if conv in (3, 4) else rng.randrange(1, 7)
        rows += [(conv, t, "user" if t % 2 else None, rng.choice(["hello", "", None, "ça va ?"]) if t < 80 else f"{conv}") for t in range(length)]
    rows += [(1000 + i, 0, "user", "all alike") for i in range(80)]
    rows += [(7, None, "user", "before the first"), (7, 0, "user", "again"), (None, 1, "user", "nobody's")]
    ids = [(5000,), (5000,), (1,)]
    got = prefix_trie(spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", depth int"), spark.createDataFrame(ids, "conv_id long"))
    assert rows_of(got) == plain(rows, [5000])


def test_small_tries(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert rows_of(prefix_trie(empty, spark.createDataFrame([(9,), (10,), (2,)], "conv_id long"))) == plain([], [9, 10, 2])
    rows = [(1, 0, "user", "x" * 100_000), (2, 0, "user", "x" * 100_000)]
    assert rows_of(prefix_trie(spark.createDataFrame(rows, TURNS))) == plain(rows)
