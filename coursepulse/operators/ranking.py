"""Exact ranks and equal-count buckets without a single-partition sort.

A global ``row_number`` or ``ntile`` moves every row into one task. Here
ranks come from histograms: rows are counted per distinct ordering value
(partially aggregated, so hot values cost nothing extra), the running count
is taken over the much smaller histogram, and it is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(c: str, ascending: bool, nulls_last: bool) -> Column:
    col = F.col(c)
    if ascending:
        return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
    return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()


RANGES_PER_DOUBLING = 64


def value_range(value: Column) -> Column:
    """Number of the range that a value lies in; greater values never get smaller numbers.

    Every doubling of the size is cut into equal ranges, so the cut needs no
    look at the data and numbers of any size spread over many ranges.
    """
    value = value.cast("double")
    size = F.least(F.greatest(F.abs(value), F.lit(1e-300)), F.lit(1e300))
    doublings = F.floor(F.log2(size))
    part = F.floor((size / F.pow(F.lit(2.0), doublings) - 1) * RANGES_PER_DOUBLING)
    place = (doublings + 1000) * RANGES_PER_DOUBLING + part
    return F.when(value == 0, 0).when(value < 0, -place).when(value.isNotNull(), place).cast("int")


def running_count(hist: DataFrame, partition: Sequence[str], value: str, count: str,
                  ascending: bool = True, nulls_last: bool = True,
                  out: str = "cum_before", total: str | None = None) -> DataFrame:
    """Add the number of rows ordered before each histogram value.

    ``hist`` holds one row per distinct numeric ``value`` within ``partition``
    with its row ``count``; ``total`` names a column for the partition's rows.

    A parallel prefix sum: values are counted within ranges, and the rows of
    all earlier ranges are added. No task sees all values of a partition; the
    ranges themselves are a few thousand however many values there are.
    """
    place = value_range(F.col(value)) if ascending else -value_range(F.col(value))
    ranged = hist.withColumn("_range", F.coalesce(place, F.lit(2 ** 30 if nulls_last else -2 ** 30)))
    names = [f"_of_{c}" for c in partition]
    sizes = ranged.groupBy(*[F.col(c).alias(n) for c, n in zip(partition, names)],
                           F.col("_range").alias("_in")).agg(F.sum(count).alias("_rows"))
    whole = Window.partitionBy(*names)
    earlier = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*names, "_in", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(whole).alias("_total"))
    same = F.col("_range") == F.col("_in")
    for c, n in zip(partition, names):
        same &= F.col(c).eqNullSafe(F.col(n))
    within = (Window.partitionBy(*partition, "_range").orderBy(_ordered(value, ascending, nulls_last))
              .rowsBetween(Window.unboundedPreceding, -1))
    counted = ranged.withColumn("_within", F.coalesce(F.sum(count).over(within), F.lit(0))).join(sizes, same)
    extra = [F.col("_total").cast("long").alias(total)] if total else []
    return counted.select(*hist.columns, (F.col("_before") + F.col("_within")).cast("long").alias(out), *extra)


def mean_ranks(hist: DataFrame, partition: Sequence[str], value: str, count: str,
               out: str = "mean_rank") -> DataFrame:
    """One-based rank of each distinct value, ties getting their mean rank."""
    ranked = running_count(hist, partition, value, count)
    return ranked.withColumn(out, F.col("cum_before") + (F.col(count) + 1) / 2.0)


def bucket_of_rank(rank: Column, total: Column, n: int) -> Column:
    """Bucket 1..n of a zero-based rank, sized like SQL ``NTILE(n)``.

    With ``q = total div n`` and ``r = total mod n`` the first ``r`` buckets
    hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big) / q) + 1).cast("int")


def position_ntile(df: DataFrame, n: int, lead: str, ties: Sequence[str],
                   out: str = "quartile", shift: int = 6) -> DataFrame:
    """``NTILE(n)`` over ``lead`` ascending (NULL last), then ``ties`` ascending.

    ``ties`` must be non-NULL integer columns that make the order total.
    Equal ``lead`` values can fall in different buckets, as with ``NTILE``.

    The zero-based rank of a row is the number of rows before its lead value,
    plus the rows before it within that value. Rows sharing a lead value are
    split further into blocks of ``2**shift`` consecutive values of the first
    tie column, so even a lead value held by a third of the rows is ranked
    by many tasks. Small histograms give the offsets:

    * per (lead, block): rows - the only table that grows with the input;
    * per lead: rows and the running count over distinct lead values;
    * per (lead, block): running count of blocks within a lead value.

    The input is shuffled once, on (lead, block), for both the offset join
    and the final row numbering.
    """
    keyed = df.select(
        "*",
        F.col(lead).isNull().alias("_lnull"),
        F.coalesce(F.col(lead).cast("long"), F.lit(0)).alias("_lval"),
        F.shiftright(F.col(ties[0]).cast("long"), shift).alias("_block"),
    )
    key = ["_lnull", "_lval", "_block"]
    blocks = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    leads = blocks.groupBy("_lnull", "_lval").agg(F.sum("_n").alias("_n"))
    leads = leads.withColumn("_lead", F.when(~F.col("_lnull"), F.col("_lval")))
    leads = running_count(leads, [], "_lead", "_n", out="_lead_before", total="_total").select(
        "_lnull", "_lval", "_lead_before", "_total")
    block_order = Window.partitionBy("_lnull", "_lval").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(*key, F.coalesce(F.sum("_n").over(block_order), F.lit(0))
                           .alias("_block_before"))
    offsets = blocks.join(leads, ["_lnull", "_lval"], "inner").select(
        *key, (F.col("_lead_before") + F.col("_block_before")).alias("_offset"), "_total")
    joined = keyed.join(offsets, key, "inner")
    w = Window.partitionBy(*key).orderBy(*[F.col(t).asc() for t in ties])
    rank = F.col("_offset") + F.row_number().over(w) - 1
    ranked = joined.withColumn(out, bucket_of_rank(rank, F.col("_total"), n))
    return ranked.drop(*key, "_offset", "_total")
