"""Near-duplicate documents, repeated lines and packing against plain versions."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import jobs
from coursepulse.llm.components import connected_components
from coursepulse.llm.line_dedup import band_hashes, drop_repeated_lines
from coursepulse.llm.near_duplicates import ngram_jaccard_groups
from coursepulse.llm.packing import best_fit, pack_documents, packed_sequences
from coursepulse.llm.words import hash_words, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited_copies(rng, text, copies, most_edits):
    for _ in range(copies):
        words = text.split(" ")
        for _ in range(rng.randrange(most_edits)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        yield " ".join(words)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(docs, size, percent):
    rng = random.Random(size)
    vocabulary = [f"v{i}" for i in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "Ä b c d e", "ä b c d e"]
    template = " ".join(rng.choices(vocabulary, k=90))
    texts += edited_copies(rng, template, 60, 12)
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(50)]
    texts += texts[10:20]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_groups(docs(rows), size=size, percent=percent).collect()}
    assert got == plain_groups(rows, size, percent)


def test_groups_of_no_rows(docs):
    assert ngram_jaccard_groups(docs([(1, "a")]).limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_stars_are_joined_in_one_step(spark):
    context = spark.sparkContext
    edges = spark.createDataFrame([(3, i) for i in range(4, 60)] + [(100, i) for i in range(101, 140)], "a long, b long")
    context.setJobGroup("stars", "components of stars")
    try:
        assert connected_components(edges).where("component = 3").count() == 57
        assert len(context.statusTracker().getJobIdsForGroup("stars")) <= 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_hashing_words_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 50] * 16_000})
    tracemalloc.start()
    try:
        assert sum(len(hash_words(part.column("text")).code) for part in slices([batch], "text")) == 16_000 * 250
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_repeated_lines_go_and_others_stay(docs):
    line = "a line that is long enough to be compared with all of the other lines in here and goes on for some more words than that"
    near = line.replace("compared", "matched")
    other = "this one says something else entirely and must never be dropped from any text"
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"short\n{near}\nend"), (3, line), (4, None), (5, ""), (6, f"x\n{line}\n{line}")]
    got = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(docs(rows)).collect()}
    want = {1: rows[0][1], 2: "short\nend", 3: "", 4: None, 5: "", 6: "x"}
    assert {i: t for i, (t, _) in got.items()} == want
    assert all(n == len(t) for t, n in got.values() if t is not None)


def test_different_lines_without_spaces_stay(docs):
    # Lines made up for this test; those of a kind begin alike.
    rng = random.Random(5)
    lines = [start + "".join(rng.choices(letters, k=50)) for start, letters in
             (("https://", "abcdefgh/"), ("- https://", "abcdefgh/"), ("2024-01-01\t", "0123456789\t"), ("本日は晴天なり、", "春夏秋冬山川海空花鳥風月")) for _ in range(5)]
    near = lines[-1][1:]
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs(list(enumerate([*lines, near])))).collect()}
    assert left == dict(enumerate([*lines, ""]))


def test_near_copies_of_a_line_leave_one(docs):
    rng = random.Random(3)
    template = " ".join(f"word{i}" for i in range(60))
    rows = list(enumerate(edited_copies(rng, template, 80, 3)))
    left = [r.text for r in drop_repeated_lines(docs(rows)).collect() if r.text]
    assert left == [rows[0][1]]


@pytest.mark.parametrize("size", [40, 80, 300])
def test_bands_find_similar_lines_of_any_length(size):
    rng = np.random.default_rng(size)
    # A tenth of either set is its own: a similarity of 0.82, at which independent values find 99.6 percent.
    hashes = rng.integers(0, 2**64, (2000, size + size // 10), np.uint64)
    first = np.arange(2001) * size
    a, b = (band_hashes(half.ravel(), first, 12, 5) for half in (hashes[:, :size], hashes[:, -size:]))
    assert (a == b).any(axis=1).mean() >= 0.985


def test_rows_that_repeat_an_id_lose_no_text_of_their_own(docs):
    # Lines made up for this test.
    a = "the first of two lines, which stands in more than one of these rows"
    b = "a second line with other words, and nothing else in the table is like it"
    rows = [(1, a), (2, a), (2, b), (2, f"{b} indeed, of all"), (3, b + "\n" + a)]
    left = sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs(rows)).collect())
    assert (1, a) in left and (2, "") in left and (3, "") in [(i, t.strip()) for i, t in left]
    assert sum(b in t for _, t in left) >= 1
    null_ids = drop_repeated_lines(docs([(1, b), (2, a)]).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert {r.text for r in null_ids} == {a, b}


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 7 and 6 open two sequences; the 3 would fit the first, which holds its source.
    assert best_fit([7, 6, 3, 2], [1, 2, 1, 4], [0, 0, 0, 0], 10) == [0, 1, 1, 0]
    # Of two sequences with equal room the earlier one is taken.
    assert best_fit([4, 4, 4], [0, 0, 0], [1, 1, 0], 12) == [0, 1, 0]


def test_packing_places_every_word_once_without_conflicts(docs):
    rng = random.Random(1)
    rows = [(i, " ".join(f"t{rng.randrange(9)}" for _ in range(rng.choice([0, 3, 20, 90]))), "en", rng.choice(["a", "b", "c", None]))
            for i in range(300)] + [(900, None), (901, "same text"), (902, "SAME  text")]
    placed = pack_documents(docs(rows), capacity=40).collect()
    words, sequences = Counter(), defaultdict(list)
    for p in placed:
        words[p.doc_id] += p.n_words
        sequences[p.sequence].append(p)
    assert words == {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    for pieces in sequences.values():
        assert sum(p.n_words for p in pieces) <= 40
        sources = [p.source for p in pieces if p.source]
        assert len(sources) == len(set(sources))
        assert not {901, 902} <= {p.doc_id for p in pieces}
    texts = Counter(w for s in packed_sequences(docs(rows), capacity=40).collect() for t in s.texts for w in WORD.findall(t or ""))
    assert texts == Counter(w for r in rows for w in WORD.findall(r[1] or ""))


def test_near_copies_of_different_sources_are_packed_apart(docs):
    rng = random.Random(2)
    template = " ".join(f"word{i}" for i in range(60))
    copies = [template, *edited_copies(rng, template, 8, 2)]
    rows = [(i, text, "en", f"source{i}") for i, text in enumerate([*copies, *[f"other{i} text" for i in range(9)]])]
    placed = {p.doc_id: p.sequence for p in pack_documents(jobs.with_clusters(docs(rows)), cluster_column="cluster").collect()}
    assert len({placed[i] for i in range(len(copies))}) == len(copies)
    assert set(placed) == {r[0] for r in rows} and len(set(placed.values())) == len(copies)
