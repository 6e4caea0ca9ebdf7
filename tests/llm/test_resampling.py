"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import re
import zlib

import numpy as np

from coursepulse.llm.resampling import gain_sums, resample, resampling_scores

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(documents, target):
    found = {i: features(t) for i, t in documents}
    have, want = [0] * 10_000, [0] * 10_000
    for counts, rows in ((have, found.values()), (want, map(features, target))):
        for _, buckets in rows:
            for b in buckets:
                counts[b] += 1
    size, aim = sum(have) + 10_000, sum(want) + 10_000
    gain = [math.floor(1000 * math.log((w + 1) * size / ((h + 1) * aim))) for h, w in zip(have, want)]
    out = {}
    for i, (_, buckets) in found.items():
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        uniform = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:len(able) // 4]):
        out[i][3] = rank + 1
    return out


def test_equals_plain_counts(spark, docs):
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta", "g7", "çé", "δοκιμή", "x" * 64, "y" * 65, "z" * 300, "中文没有空格的长句子" * 9, "it's", "a-b"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(200)]
    texts += [None, "", " .,! ", "one", "same words " * 30, "same words " * 30, "long " * 70_000, "\x00tab\tand\x7fdelete"]
    rows = list(enumerate(texts))
    target = ["same words alpha", None, "Beta beta", texts[0]]
    frame = docs(rows).withColumnRenamed("n_chars", "score")
    got = {r.doc_id: list(r)[1:] for r in resampling_scores(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == plain(rows, target)


def test_draw_leans_towards_the_target(spark, docs):
    rows = [(i, " ".join(["ship sail harbour" if i % 4 == 0 else "court judge appeal"] * 10)) for i in range(400)]
    drawn = resample(docs(rows), spark.createDataFrame([("ship harbour sail ship sail",)] * 50, "text string")).collect()
    assert len(drawn) == 100 and sum(r.doc_id % 4 == 0 for r in drawn) > 60 and drawn[0].source == "web"


def test_empty_tables_and_repeated_ids(spark, docs):
    empty = docs([(1, "a")]).limit(0)
    assert resampling_scores(empty, empty).count() == 0
    rows = resampling_scores(docs([(1, "w " * 20), (1, "w " * 20), (None, "w " * 20), (2, "w " * 20)]), empty).collect()
    assert len(rows) == 4 and [r["rank"] for r in rows if r["rank"]] == [1]


def test_planes_add_up_to_the_product():
    rng = np.random.default_rng(5)
    counts, gains = rng.integers(0, 3000, (7, 10_000)) * (rng.random((7, 10_000)) < 0.01), rng.integers(-20_000, 20_000, 10_000)
    row, bucket = np.nonzero(counts)
    assert (gain_sums(row * 10_048 + bucket, counts[row, bucket], 7, gains) == counts @ gains).all()
