"""Exact vector search against sorting all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm.cover_trees import CoverTree
from coursepulse.llm.vector_search import nearest_by_product


def plain(rows, k, scale=256.0):
    usable = [(i, np.floor(scale * np.array(v, float)).astype(int)) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for i, q in usable:
        if i % 5:
            continue
        scored = sorted((-int(q[:len(v)] @ v[:len(q)]), j) for j, v in usable if j != i)
        out[i] = [(j, -s) for s, j in scored[:k]]
    return {i: found for i, found in out.items() if found}


def searched(frame, k, **choices):
    out = {}
    for r in sorted(nearest_by_product(frame, F.col("vec_id") % 5 == 0, k=k, **choices).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def vectors(rng, rows, width=8):
    around = rng.normal(size=(6, width)) * 3
    made = [(i, (around[i % 6] + rng.normal(size=width) * (0.05 if i % 3 else 2)).tolist()) for i in range(rows)]
    return made + [(rows + i, made[7][1]) for i in range(rows // 3)]


@pytest.mark.parametrize("block_rows, k", [(8192, 5), (40, 5), (25, 1), (40, 400)])
def test_equals_sorting_all_products(spark, block_rows, k):
    rows = vectors(np.random.default_rng(k), 300)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert searched(frame, k, block_rows=block_rows) == plain(rows, k)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (10, [-1.0]), (15, [0.004, 1e6]),
            (20, None), (6, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [9.0, 9.0])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, id string, score int")
    assert searched(frame, 3) == plain(rows, 3)
    assert searched(frame.limit(0), 3) == {} and searched(frame.limit(1), 3) == {}


def test_every_row_lies_within_its_nodes():
    points = np.random.default_rng(1).normal(size=(2000, 5))
    tree = CoverTree(points)
    assert sorted(tree.rows) == list(range(2000)) and len(tree.first) > 100
    for a, b, centre, radius in zip(tree.first, tree.last, tree.centre, tree.radius):
        assert np.linalg.norm(points[tree.rows[a:b]] - centre, axis=1).max() <= radius + 1e-9
