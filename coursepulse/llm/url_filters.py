"""Block and allow lists for URLs, matched on hashes of host and path prefixes.

A rule names a host and the beginning of a path. Every URL is expanded into
the combinations of its host suffixes and path prefixes, as browsers do for
their lists of unsafe sites: the short hash prefix of each combination is
joined with the rules, the full digest confirms it, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHORT_HASH = 8


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules from ``(verdict, "host/path/")``; a path ends at a slash."""
    rows = []
    for verdict, text in rules:
        host, slash, path = text.partition("/")
        if verdict not in ("allow", "block") or not host or not text.endswith("/"):
            raise ValueError(f"not a rule: {verdict} {text}")
        rows.append((verdict, text, host.lower(), slash + path))
    return spark.createDataFrame(rows, "verdict string, rule string, rule_host string, rule_path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the
    rule's path. Of several fitting rules the longest wins; of equal ones,
    ``allow``. Without one, ``rule`` is NULL and ``verdict`` is ``default``. A
    NULL URL or one without ``://`` has an empty host and path. Columns of
    ``pages`` with the names of the four results are replaced. Every input
    row gives one row, repeated ones too.
    """
    rule = rules.select(
        F.substring(_digest(F.col("rule_host"), F.col("rule_path")), 1, _SHORT_HASH).alias("short"),
        _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allows"), "rule", "verdict").alias("hit"))
    # No combination is longer than the deepest rule, so others need not be tried.
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    labels, steps = depth[0] or 0, depth[1] or 0

    url = F.col(url_column)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("page"),
                        url_host(url).alias("host"), url_path(url).alias("path"))
    hosts = F.array(*[F.substring_index("host", ".", -n) for n in range(1, max(labels, 1) + 1)])
    slashes = F.regexp_count("path", F.lit("/"))
    paths = F.array(*[F.when(slashes >= n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in range(1, max(steps, 1) + 1)])
    expressions = F.flatten(F.transform(F.array_distinct(hosts), lambda h: F.transform(
        F.filter(paths, lambda p: p.isNotNull()), lambda p: _digest(h, p))))
    tried = rows.select("*", F.explode_outer(expressions).alias("digest"))
    tried = tried.withColumn("short", F.substring("digest", 1, _SHORT_HASH))
    matched = tried.join(rule, "short", "left").select(
        "row", "page", "host", "path", F.when(F.col("digest") == F.col("rule_digest"), F.col("hit")).alias("hit"))
    best = matched.groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"),
                                      F.first("path").alias("path"), F.max("hit").alias("hit"))
    return best.select("page.*", "host", "path", F.col("hit.rule").alias("rule"),
                       F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
