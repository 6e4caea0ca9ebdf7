"""Connected components by alternating star contraction, on Spark joins.

Every step replaces edges by edges to smaller ids until each node points at
the smallest id of its component (large-star and small-star, Kiveris et al.,
"Connected Components in MapReduce and Beyond"). A step shuffles the edges
once by their first end, and groups and joins them where they lie. Its rows
are pairs of ids, and no node's neighbours are gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle


def _with_lowest(edges: DataFrame) -> DataFrame:
    """The distinct ``a, b`` with ``low`` and ``high``, the least and greatest ``b`` of each ``a``."""
    dealt = edges.repartition("a").distinct()
    return dealt.join(dealt.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")), "a")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("edge")).select("edge.*")


def _contracted(around: DataFrame) -> DataFrame:
    """One large-star and one small-star step."""
    large = around.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    return _with_lowest(large).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    ``component`` is the smallest id reachable from ``node``. Edges are
    undirected; loops, repeats and NULL ends are ignored. An empty input
    gives an empty result.
    """
    around = settle(_with_lowest(_both_ways(edges.where("a <> b"))))
    # Done when every node with a smaller neighbour has no other.
    while not around.where("low < a AND low < high").isEmpty():
        around = settle(_with_lowest(_both_ways(_contracted(around))))
    return around.where("b = low").select(F.col("a").alias("node"), F.least("a", "low").alias("component"))
