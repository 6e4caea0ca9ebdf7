"""Joins, ordered picks, set and reshaping operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.session import ensure_checkpoint_dir, shared_root

# Largest dimension that is sent whole to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df``'s optimized plan (from file sizes; no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its plan's size estimate is small.

    For a stored table that is the size of its files. A larger side is left to
    the planner, which shuffles both sides and splits skewed keys (AQE).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for plans that read it more than once.

    The rows go to the shared checkpoint folder and belong to this DataFrame
    alone, so a later call over the same path reads the files that are there
    by then. Spark's cache would match the equal plan and return old rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """Compute wide rows once, for plans that read different columns of them.

    Like ``reuse``, but as Parquet in a new folder on shared storage: the files
    are small, and each plan reads only the columns and rows it needs.
    """
    folder = f"{shared_root(df.sparkSession)}/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_few(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Compute a derived table of narrow rows once and mark it for broadcast if it is short.

    Its plan's size estimate says nothing about an aggregate, so rows are counted.
    """
    known = reuse(df)
    return F.broadcast(known) if known.limit(max_rows + 1).count() <= max_rows else known


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread ``df``'s rows evenly over the cluster's cores.

    With ``keys``, which should have many values, equal ones stay together, so
    that grouping by them needs no further shuffle.

    For CPU-heavy row-wise work (text parsing), which costs far more than the
    shuffle. The number of partitions an input arrives in tells nothing: a row
    group of a Parquet file is read by one task, and the others stay empty.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner") -> DataFrame:
    """Join a fact to a dimension on differently named keys.

    ``inner`` drops facts without a match; ``left`` keeps them with NULLs.
    A key held by several dimension rows yields one row per match.
    """
    small = broadcast_if_small(dim)
    return fact.join(small, fact[fact_key] == small[dim_key], how)


def order_fields(c: Column | str, ascending: bool = True, nulls_last: bool = True) -> list[Column]:
    """Struct fields that make ``min`` pick rows in the given order.

    A NULL flag leads each value because struct comparison alone would put
    NULL first. Descending order negates the value, so it needs a number.
    """
    c = F.col(c) if isinstance(c, str) else c
    flag = c.isNull() if nulls_last else c.isNotNull()
    value = c if ascending else -(c.cast("double"))
    return [flag, value]


def first_in_order(order: Sequence[tuple[Column | str, bool, bool]],
                   payload: dict[str, Column | str]) -> Column:
    """Aggregate: the payload of the first row under ``order``.

    ``order`` holds (column, ascending, nulls_last) entries. Runs as a plain
    ``min`` of a struct, so it is partially aggregated before the shuffle,
    and needs no sort or window.
    """
    fields = []
    for i, (c, asc, nl) in enumerate(order):
        flag, value = order_fields(c, asc, nl)
        fields += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
    for name, c in payload.items():
        fields.append((F.col(c) if isinstance(c, str) else c).alias(name))
    return F.min(F.struct(*fields))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (partial top-k on every task)."""
    return df.orderBy(*order).limit(k)


# Where a row stands in the files behind a DataFrame.
FILE_PLACE = ("_metadata.file_name", "_metadata.row_index")


def sample_rows(df: DataFrame, n: int, seed: int, place: Sequence[str] = ()) -> DataFrame:
    """``n`` rows drawn uniformly without replacement; same seed, same rows.

    Every row gets a random number and the ``n`` smallest win, which Spark
    computes as a distributed top-k. With ``place``, columns that tell rows
    apart, the number is a hash of them and the seed, and the draw does not
    depend on how the input is split into tasks.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *place) if place else F.rand(seed)).limit(n)


def filter_by_scalar(df: DataFrame, column: str, one_row: DataFrame, value: str) -> DataFrame:
    """Rows whose ``column`` equals the single value of ``one_row``.

    An empty or NULL scalar matches nothing. The one-row side is broadcast.
    """
    key = one_row.select(F.col(value).alias("_scalar")).limit(1)
    return df.join(F.broadcast(key), df[column] == key["_scalar"], "left_semi")


def union_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    value_type: str = "double") -> DataFrame:
    """Long form ``(ids..., metric, value)``, one row per input row and metric.

    NULL values are kept.
    """
    cast = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), "metric", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, simple type and non-NULL count of every column.

    One aggregation pass; the result is re-shaped with ``inline``.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries), F.col("_rows").alias("row_count"))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with a NULL part or held by more than one row.

    Rows are first collapsed to distinct full rows with their counts, which
    is partially aggregated, then counted per key: ``row_count`` rows and
    ``distinct_rows`` different rows per key, NULLs equal.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*keys).agg(F.sum("_n").alias("row_count"),
                                          F.count(F.lit(1)).alias("distinct_rows"))
    has_null = None
    for k in keys:
        has_null = F.col(k).isNull() if has_null is None else has_null | F.col(k).isNull()
    return (per_key.withColumn("has_null", has_null)
            .where(F.col("has_null") | (F.col("row_count") > 1))
            .select(*keys, "row_count", "distinct_rows", "has_null"))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` plus the rows whose key it lacks; existing rows unchanged."""
    new = rows.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: dict[str, Column | str], when: Column | None = None) -> DataFrame:
    """Overwrite columns of matched target rows from a source keyed uniquely.

    ``assignments`` maps target columns to source expressions. A match sets
    the value even when it is NULL; ``when`` (over source columns) can limit
    the rows that are set. Unmatched rows keep their values.
    """
    src = source.select(*keys, *[(F.col(e) if isinstance(e, str) else e).alias(f"_new_{c}")
                                 for c, e in assignments.items()],
                        (F.lit(True) if when is None else when).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    out = []
    for name in target.columns:
        if name in assignments:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{name}"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)
