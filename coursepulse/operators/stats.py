"""Rank tests and correlations computed from histograms.

Ranks with ties depend only on a value's position among distinct values, so
they come from per-value counts with a running count over distinct values;
rows are never sorted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.ranking import mean_ranks

# Complementary error function, rational Chebyshev fit with fractional error
# below 1.2e-7 (Press et al., Numerical Recipes, section 6.2, erfcc).
_ERFC_COEFFICIENTS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                      0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def erfc(x: Column) -> Column:
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = F.lit(_ERFC_COEFFICIENTS[-1])
    for c in reversed(_ERFC_COEFFICIENTS[:-1]):
        poly = c + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(2.0 - ans)


def two_sided_normal_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(z) / F.sqrt(F.lit(2.0)))


def mann_whitney(values: DataFrame, by: Sequence[str], group: str, value: str,
                 first: str, second: str) -> DataFrame:
    """Mann-Whitney U of ``first`` against ``second`` within each ``by`` group.

    Normal approximation with tie correction, no continuity correction.
    Output: ``by..., n_first, n_second, mean_first, mean_second, u, z, p``.
    """
    present = values.where(F.col(value).isNotNull() & F.col(group).isin(first, second))
    hist = present.groupBy(*by, value).agg(
        F.count(F.when(F.col(group) == first, 1)).alias("_nb"),
        F.count(F.when(F.col(group) == second, 1)).alias("_nc"),
        F.count(F.lit(1)).alias("_t"))
    ranked = mean_ranks(hist, by, value, "_t")
    sums = ranked.groupBy(*by).agg(
        F.sum("_nb").alias("nb"), F.sum("_nc").alias("nc"),
        F.sum(F.col("_nb") * F.col("mean_rank")).alias("_rank_sum"),
        F.sum(F.col("_nb").cast("double") * F.col(value)).alias("_sum_b"),
        F.sum(F.col("_nc").cast("double") * F.col(value)).alias("_sum_c"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_ties"))
    nb, nc = F.col("nb").cast("double"), F.col("nc").cast("double")
    big_n = nb + nc
    both = (F.col("nb") > 0) & (F.col("nc") > 0)
    u = F.col("_rank_sum") - nb * (nb + 1) / 2
    var = nb * nc / 12.0 * ((big_n + 1) - F.col("_ties") / (big_n * (big_n - 1)))
    z = F.when(both & (var > 0), (u - nb * nc / 2) / F.sqrt(var))
    return sums.select(
        *by, F.col("nb").cast("long").alias("n_first"), F.col("nc").cast("long").alias("n_second"),
        F.when(F.col("nb") > 0, F.col("_sum_b") / nb).alias("mean_first"),
        F.when(F.col("nc") > 0, F.col("_sum_c") / nc).alias("mean_second"),
        F.when(both, u).alias("u"), z.alias("z"), two_sided_normal_p(z).alias("p"))


def _pearson_from_sums(n, sx, sy, sxx, syy, sxy) -> Column:
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    tiny = 1e-12
    return F.when((n >= 2) & (vx > tiny * F.greatest(sxx, F.lit(1.0)))
                  & (vy > tiny * F.greatest(syy, F.lit(1.0))), cov / F.sqrt(vx * vy))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """``n, r`` over rows where both are non-NULL; NULL r if n < 2 or constant."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    sums = both.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(x).cast("double")).alias("sx"),
        F.sum(F.col(y).cast("double")).alias("sy"),
        F.sum(F.col(x).cast("double") ** 2).alias("sxx"),
        F.sum(F.col(y).cast("double") ** 2).alias("syy"),
        F.sum(F.col(x).cast("double") * F.col(y)).alias("sxy"))
    c = {k: F.col(k) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")}
    return sums.select(F.col("n").cast("long").alias("n"),
                       _pearson_from_sums(c["n"].cast("double"), c["sx"], c["sy"], c["sxx"],
                                          c["syy"], c["sxy"]).alias("r"))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """``n, rho``: Pearson correlation of mean ranks, over rows with both values.

    Rows are reduced to a joint histogram of (x, y) pairs; ranks come from
    the two marginal histograms and are joined to the pairs, so a heavily
    repeated value is one histogram row.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).alias("_x"), F.col(y).alias("_y"))
    joint = both.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_n"))
    rx = mean_ranks(joint.groupBy("_x").agg(F.sum("_n").alias("_c")), [], "_x", "_c", "_rx")
    ry = mean_ranks(joint.groupBy("_y").agg(F.sum("_n").alias("_c")), [], "_y", "_c", "_ry")
    ranked = (joint.join(rx.select("_x", "_rx"), ["_x"], "inner")
              .join(ry.select("_y", "_ry"), ["_y"], "inner"))
    w = F.col("_n").cast("double")
    sums = ranked.agg(
        F.sum("_n").alias("n"), F.sum(w * F.col("_rx")).alias("sx"),
        F.sum(w * F.col("_ry")).alias("sy"), F.sum(w * F.col("_rx") ** 2).alias("sxx"),
        F.sum(w * F.col("_ry") ** 2).alias("syy"),
        F.sum(w * F.col("_rx") * F.col("_ry")).alias("sxy"))
    return sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        _pearson_from_sums(F.col("n").cast("double"), F.col("sx"), F.col("sy"), F.col("sxx"),
                           F.col("syy"), F.col("sxy")).alias("rho"))
