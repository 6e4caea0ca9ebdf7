"""Box-plot statistics per group, exact and approximate.

Quartiles interpolate linearly at the zero-based position ``n*p - 0.5``,
clamped to ``[0, n-1]`` (definition 5 of Hyndman and Fan). Whiskers reach
the furthest values within 1.5 IQR of the box.

The exact form never sorts rows: values are counted per group and distinct
value, the running count is taken over that histogram, and each needed
order statistic is the greatest value whose running count does not exceed
its rank - one conditional ``max`` per statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.ranking import running_count
from coursepulse.operators.relational import broadcast_if_few

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
WHISKER_REACH = 1.5


def value_histogram(values: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows per group and distinct non-NULL value, as ``cnt``."""
    return (values.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt")))


def _positions(n):
    out = {}
    for name, p in QUARTILES:
        pos = F.least(F.greatest(n * p - 0.5, F.lit(0.0)), n - 1.0)
        out[name] = (F.floor(pos), F.ceil(pos), pos - F.floor(pos))
    return out


def _with_whiskers(values: DataFrame, stats: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add the whiskers to ``stats``, with one more pass over ``values`` (or their histogram)."""
    stats = broadcast_if_few(stats)
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - WHISKER_REACH * iqr
    high_fence = F.col("q3") + WHISKER_REACH * iqr
    whiskers = values.join(stats.select(*groups, "q1", "q3"), list(groups), "inner").groupBy(*groups).agg(
        F.min(F.when(F.col(value) >= low_fence, F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= high_fence, F.col(value))).alias("upper_whisker"),
    )
    return whiskers.join(stats, list(groups), "inner").select(
        *groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker")


def exact_box_stats(values: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups..., n, q1, median, q3, lower_whisker, upper_whisker``."""
    hist = value_histogram(values, groups, value)
    ranked = running_count(hist, groups, value, "cnt", total="n")
    pos = _positions(F.col("n"))
    picks = []
    for name, (lo, hi, _) in pos.items():
        picks.append(F.max(F.when(F.col("cum_before") <= lo, F.col(value))).alias(f"_{name}_lo"))
        picks.append(F.max(F.when(F.col("cum_before") <= hi, F.col(value))).alias(f"_{name}_hi"))
    order_stats = ranked.groupBy(*groups, "n").agg(*picks)
    cols = [*groups, "n"]
    for name, (_, _, frac) in pos.items():
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return _with_whiskers(hist, order_stats.select(*cols), groups, value)


def approx_box_stats(values: DataFrame, groups: Sequence[str], value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Box statistics from ``percentile_approx`` quartiles; ``n`` is exact.

    Each quartile's rank is within ``n / accuracy`` of the exact position.
    Only the mergeable summaries and whiskers of each task are shuffled.
    """
    present = values.where(F.col(value).isNotNull())
    stats = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [p for _, p in QUARTILES], accuracy).alias("_q"))
    stats = stats.select(*groups, "n", *[F.col("_q")[i].alias(name)
                                         for i, (name, _) in enumerate(QUARTILES)])
    return _with_whiskers(present, stats, groups, value)


def outside_whiskers(values: DataFrame, stats: DataFrame, groups: Sequence[str],
                     value: str) -> DataFrame:
    """Input rows whose value lies beyond their group's whiskers."""
    bounds = broadcast_if_few(stats.select(*groups, "lower_whisker", "upper_whisker"))
    joined = values.where(F.col(value).isNotNull()).join(bounds, list(groups), "inner")
    return joined.where((F.col(value) < F.col("lower_whisker"))
                        | (F.col(value) > F.col("upper_whisker"))).select(*groups, value)
