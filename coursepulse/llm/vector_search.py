"""Exact top-k search by inner product, queries and data in one cover tree.

The upper level of the tree are cells around vectors that a bounded sample
picks farthest first. Every vector, query or not, joins the cell of the nearest
one; large cells are cut into blocks by hash. A task holds one block at a time
and searches it with cover trees of its own (:mod:`cover_trees`).

Queries first meet one block of their own cell. The worst k-th score among a
cell's queries then rules out whole cells by their covering radii. What is left
is visited most promising first, in steps of 16 times as many blocks, so scores
found early keep later steps from returning rows that can't win.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.cover_trees import best_product, farthest_first, search
from coursepulse.llm.storage import settle

# The upper level is fitted on at most this many vectors and has at most so many cells.
SAMPLE_ROWS = 4096
MOST_CELLS = 256
BLOCK_ROWS = 8192
_STEP = 16
_PLACED = "id long, vector binary, cell int, gap double, is_query boolean"
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Integer components ``floor(scale * x)``, one row per usable vector, and which rows are usable."""
    lists = [None if v is None else np.array([math.nan if x is None else x for x in v], float) for v in vectors.to_pylist()]
    good = np.array([v is not None and bool(np.isfinite(v).all()) for v in lists], bool)
    width = max((len(v) for v, g in zip(lists, good) if g), default=0)
    out = np.zeros((int(good.sum()), width))
    for row, vector in zip(out, (v for v, g in zip(lists, good) if g)):
        row[:len(vector)] = vector
    return np.floor(scale * out).astype(np.int64), good


def _fast_matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_matrix` without a Python list per row when all vectors are whole and equally long."""
    flat, rows = vectors.flatten(), len(vectors)
    if rows and not vectors.null_count and not flat.null_count and len(flat) % rows == 0:
        lengths = np.diff(vectors.offsets.to_numpy())
        values = flat.to_numpy(zero_copy_only=False).astype(float)
        if (lengths == lengths[0]).all() and np.isfinite(values).all():
            return np.floor(scale * values).astype(np.int64).reshape(rows, -1), np.ones(rows, bool)
    return _matrix(vectors, scale)


def _packed(matrix: np.ndarray) -> list[bytes]:
    """Rows as bytes: a width of 2 or 8 bytes a component, then the components."""
    if not matrix.size or np.abs(matrix).max() < 2 ** 15:
        return [b"\2" + row.tobytes() for row in matrix.astype("<i2")]
    return [b"\10" + row.tobytes() for row in matrix.astype("<i8")]


def _unpacked(rows: list[bytes]) -> np.ndarray:
    """The matrix of packed rows; shorter vectors are filled up with zeros."""
    if len({(len(r), r[0]) for r in rows}) == 1:
        joined = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)[:, 1:]
        return np.ascontiguousarray(joined).view(f"<i{rows[0][0]}").astype(np.int64).reshape(len(rows), -1)
    parts = [np.frombuffer(r, f"<i{r[0]}", offset=1) for r in rows]
    out = np.zeros((len(parts), max(map(len, parts))), np.int64)
    for row, part in zip(out, parts):
        row[:len(part)] = part
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _fit_cells(rows: DataFrame, total: int, scale: float, block_rows: int) -> np.ndarray:
    """Centres of the upper level, picked from a sample that a hash of the ids draws."""
    share = min(1.0, 1.25 * SAMPLE_ROWS / total)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(SAMPLE_ROWS)
    sample, _ = _matrix(pa.array([r.vector for r in drawn.select("vector").collect()], pa.list_(pa.float64())), scale)
    if not len(sample):
        return np.zeros((1, 0))
    picks, _, _ = farthest_first(sample.astype(float), min(MOST_CELLS, math.ceil(total / block_rows)))
    return sample[picks].astype(float)


def _place(rows: DataFrame, centres: np.ndarray, scale: float) -> DataFrame:
    """Every usable vector with its cell and its distance from the cell's centre."""
    def run(batches):
        for batch in batches:
            matrix, good = _fast_matrix(batch.column("vector"), scale)
            width = max(matrix.shape[1], centres.shape[1])
            points, around = _widened(matrix, width).astype(float), _widened(centres, width)
            gaps = (points ** 2).sum(axis=1)[:, None] - 2 * points @ around.T + (around ** 2).sum(axis=1)
            cell = gaps.argmin(axis=1) if len(points) else np.zeros(0, np.int64)
            gap = np.linalg.norm(points - around[cell], axis=1)
            chosen = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("id"), pa.array(_packed(matrix), pa.binary()), pa.array(cell.astype(np.int32)), pa.array(gap), chosen.column("is_query")],
                ["id", "vector", "cell", "gap", "is_query"])
    return rows.mapInArrow(run, _PLACED)


def _search_blocks(k: int):
    """Search a stream of blocks: the data rows of a block come first, then its queries."""
    def run(batches):
        block, ids, vectors, data = None, [], [], None
        for batch in batches:
            table = batch.to_pydict()
            keys = np.array([table["cell"], table["salt"], table["asks"]]).T
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if block != (keys[a][0], keys[a][1]):
                    block, ids, vectors, data = (keys[a][0], keys[a][1]), [], [], None
                if not keys[a][2]:
                    ids += table["id"][a:b]
                    vectors += table["vector"][a:b]
                    continue
                if not ids:
                    continue
                if data is None:
                    data = _unpacked(vectors)
                queries = _unpacked(table["vector"][a:b])
                width = max(queries.shape[1], data.shape[1])
                query_ids, data_ids = np.array(table["id"][a:b]), np.array(ids)
                floor = np.array([-np.inf if s is None else s for s in table["worst"][a:b]], float)
                q, d, score = search(_widened(queries, width), query_ids, floor, _widened(data, width), data_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(data_ids[d]), pa.array(score)], ["query_id", "vec_id", "score"])
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _kth_scores(found: DataFrame, k: int) -> DataFrame:
    return found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))


def _visits(cells: list, worst: dict, centres: np.ndarray, step: int, block_rows: int) -> list[tuple[int, int, int, int]]:
    """``(query cell, data cell, first salt, last salt)`` of the blocks to visit in ``step``.

    At most ``MOST_CELLS`` squared pairs, however large the table is.
    """
    number = np.array([c.cell for c in cells], np.int64)
    centre, radius = centres[number], np.array([c.radius for c in cells])
    norm = np.linalg.norm(centre, axis=1)
    blocks = np.array([_salts(c.n, block_rows) for c in cells])
    low, high = (0, 1) if step == 0 else (_STEP ** (step - 1), _STEP ** step)
    out = []
    for i, cell in enumerate(cells):
        if not cell.queries:
            continue
        n = len(cells)
        bound = best_product(np.repeat(centre[i:i + 1], n, 0), np.repeat(norm[i], n), np.repeat(cell.query_radius, n), centre, norm, radius)
        # The own cell leads, so that the first step gives every query close rows.
        order = np.lexsort((-bound, np.arange(n) != i))
        before = np.cumsum(blocks[order]) - blocks[order]
        for j, first in zip(order.tolist(), before.tolist()):
            a, b = max(low - first, 0), min(high - first, int(blocks[j]))
            if a < b and bound[j] >= worst.get(cell.cell, -math.inf):
                out.append((cell.cell, int(number[j]), a, b - 1))
    return out


def _salts(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / block_rows))


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
                       vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every query row.

    Components count as ``floor(scale * x)``; the score is their exact inner
    product, and ties go to the smaller id. A row never finds its own id.
    Vectors that are NULL or hold a NULL or non-finite component, and rows
    without an id, take no part. Shorter vectors count as zero beyond their
    end. Rows that share an id are candidates each; as queries, the least of
    their vectors asks for all. Without candidates a query has no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id IS NOT NULL AND vector IS NOT NULL")
    total = max(1, rows.count())
    centres = _fit_cells(rows, total, scale, block_rows)
    placed = settle(_place(rows, centres, scale))
    cells = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("gap").alias("radius"), F.count_if("is_query").alias("queries"),
        F.max(F.when(F.col("is_query"), F.col("gap"))).alias("query_radius")).collect()
    spark = vectors.sparkSession
    salts = F.element_at(F.array(*[F.lit(n) for n in _salts_by_cell(cells, len(centres), block_rows)]), F.col("cell") + 1)
    data = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), salts).cast("int").alias("salt"),
                         F.lit(False).alias("asks"), F.lit(None).cast("long").alias("worst"))
    queries = placed.where("is_query").groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("q")).select("id", "q.*")
    found, worst, step = spark.createDataFrame([], f"{_FOUND}, rank int"), {}, 0
    blocks = sum(_salts(c.n, block_rows) for c in cells)
    while step == 0 or _STEP ** (step - 1) < blocks:
        visits = _visits(cells, worst, centres, step, block_rows)
        step += 1
        if not visits:
            continue
        plan = F.broadcast(spark.createDataFrame(visits, "cell int, visited int, low int, high int"))
        asking = queries.join(_kth_scores(found, k), "id", "left").join(plan, "cell").select("id", "vector", F.col("visited").alias("cell"), F.explode(F.sequence("low", "high")).alias("salt"),
                                                  F.lit(True).alias("asks"), "worst")
        both = data.unionByName(asking).repartition("cell", "salt").sortWithinPartitions("cell", "salt", "asks")
        fresh = both.mapInArrow(_search_blocks(k), _FOUND)
        found = settle(_ranked(found.select("query_id", "vec_id", "score").unionByName(fresh), k))
        limits = queries.select("id", "cell").join(_kth_scores(found, k), "id", "left").groupBy("cell").agg(
            F.min("worst").alias("worst"), F.count_if(F.col("worst").isNull()).alias("open"))
        worst = {r.cell: r.worst for r in limits.collect() if not r.open}
    return found.select("query_id", "rank", "vec_id", "score")


def _salts_by_cell(cells: list, count: int, block_rows: int) -> list[int]:
    out = [1] * count
    for c in cells:
        out[c.cell] = _salts(c.n, block_rows)
    return out
