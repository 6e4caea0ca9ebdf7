"""Operators against brute-force versions on small, odd inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursepulse.operators import quantiles, ranking, relational, stats


@pytest.mark.parametrize("n_rows", [1, 3, 4, 6, 10, 1003])
def test_position_ntile_equals_ntile(spark, n_rows):
    rnd = random.Random(n_rows)
    # Many equal totals and NULLs, so ties cross bucket borders.
    rows = [(rnd.choice([None, 0, 0, 0, 1, 2, 5, 9]), 10_000_000 + rnd.randrange(0, 500), k)
            for k in range(n_rows)]
    df = spark.createDataFrame(rows, "total int, sid int, cid int")
    got = ranking.position_ntile(df, 4, "total", ["sid", "cid"], shift=3)
    w = Window.orderBy(F.col("total").asc_nulls_last(), "sid", "cid")
    want = df.withColumn("quartile", F.ntile(4).over(w))
    assert sorted(map(tuple, got.select("sid", "cid", "quartile").collect())) == \
        sorted(map(tuple, want.select("sid", "cid", "quartile").collect()))


@pytest.mark.parametrize("ascending, nulls_last", [(True, True), (True, False), (False, True)])
def test_running_count_equals_one_window(spark, ascending, nulls_last):
    rnd = random.Random(9)
    values = {None, 0.0, -0.5, 1.0, 2.0, math.nextafter(2.0, 0), math.nextafter(2.0, 3), 1e-320, -1e-310, 1e308, float("inf"), float("-inf"), float("nan")}
    values |= {rnd.choice([-1, 1]) * 10 ** rnd.uniform(-3, 6) for _ in range(400)}
    rows = [(group, v, rnd.randrange(1, 5)) for group in (None, "a", "b") for v in values]
    hist = spark.createDataFrame(rows, "g string, v double, n long")
    got = ranking.running_count(hist, ["g"], "v", "n", ascending, nulls_last, total="all")
    order = {(True, True): F.col("v").asc_nulls_last(), (True, False): F.col("v").asc_nulls_first(), (False, True): F.col("v").desc_nulls_last()}
    w = Window.partitionBy("g")
    before = F.coalesce(F.sum("n").over(w.orderBy(order[ascending, nulls_last]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    want = hist.withColumn("cum_before", before).withColumn("all", F.sum("n").over(w))
    assert got.exceptAll(want).count() == 0 and got.count() == len(rows)
    assert got.groupBy("g", ranking.value_range(F.col("v"))).count().count() > 300


def _definition5(values, p):
    x = sorted(values)
    n = len(x)
    pos = min(max(n * p - 0.5, 0), n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return x[lo] + (pos - lo) * (x[hi] - x[lo])


def test_exact_box_stats_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g, size in (("a", 1), ("b", 2), ("c", 4), ("d", 57), ("e", 501)):
        for _ in range(size):
            rows.append((g, float(rnd.choice([0, 0, 1, 2, 3, 50, rnd.random() * 10]))))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles.exact_box_stats(df, ["g"], "v").collect()}
    for g, group in pd.DataFrame(rows, columns=["g", "v"]).dropna().groupby("g"):
        vals = list(group["v"])
        q1, med, q3 = (_definition5(vals, p) for p in (0.25, 0.5, 0.75))
        iqr = q3 - q1
        lw = min(v for v in vals if v >= q1 - 1.5 * iqr)
        uw = max(v for v in vals if v <= q3 + 1.5 * iqr)
        r = got[g]
        assert r["n"] == len(vals)
        for a, b in ((r["q1"], q1), (r["median"], med), (r["q3"], q3),
                     (r["lower_whisker"], lw), (r["upper_whisker"], uw)):
            assert a == pytest.approx(b)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    r = quantiles.exact_box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.5, 2.5, 3.5)


def _mean_ranks(values):
    return pd.Series(values).rank(method="average").to_numpy()


def test_mann_whitney_brute_force(spark):
    rnd = random.Random(5)
    rows = [("m", rnd.choice(["b", "c"]), float(rnd.choice([1, 2, 2, 3, 4, 4, 4, 7])))
            for _ in range(200)]
    rows += [("only_b", "b", 1.0), ("only_b", "b", 2.0)]
    df = spark.createDataFrame(rows, "metric string, grp string, v double")
    got = {r["metric"]: r for r in stats.mann_whitney(df, ["metric"], "grp", "v", "b", "c").collect()}
    m = [r for r in rows if r[0] == "m"]
    vals = [r[2] for r in m]
    ranks = _mean_ranks(vals)
    nb = sum(1 for r in m if r[1] == "b")
    nc = len(m) - nb
    u = sum(rk for rk, r in zip(ranks, m) if r[1] == "b") - nb * (nb + 1) / 2
    n = nb + nc
    ties = pd.Series(vals).value_counts().to_numpy().astype(float)
    var = nb * nc / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1)))
    z = (u - nb * nc / 2) / math.sqrt(var)
    p = math.erfc(abs(z) / math.sqrt(2))
    r = got["m"]
    assert (r["n_first"], r["n_second"]) == (nb, nc)
    assert r["u"] == pytest.approx(u)
    assert r["z"] == pytest.approx(z)
    assert r["p"] == pytest.approx(p, rel=1e-5, abs=1e-9)
    assert got["only_b"]["u"] is None and got["only_b"]["n_first"] == 2


def test_spearman_and_pearson_brute_force(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([0, 0, 3, 10, 25, None]), rnd.choice([2, 3, 4, 5, None]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "x int, y int")
    clean = pd.DataFrame(rows, columns=["x", "y"]).dropna()
    want = np.corrcoef(_mean_ranks(clean["x"]), _mean_ranks(clean["y"]))[0, 1]
    got = stats.spearman(df, "x", "y").first()
    assert got["n"] == len(clean) and got["rho"] == pytest.approx(want)
    got_p = stats.pearson(df, "x", "y").first()
    assert got_p["r"] == pytest.approx(np.corrcoef(clean["x"], clean["y"])[0, 1])
    const = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "x int, y int")
    assert stats.spearman(const, "x", "y").first()["rho"] is None
    assert stats.pearson(const.limit(1), "x", "y").first()["r"] is None


def test_first_in_order_nulls(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 3, 7), (1, 3, 6), (2, 1, 1)],
                               "k int, w int, v int")
    pick = relational.first_in_order([("w", False, False), ("v", True, True)], {"v": "v"})
    got = dict(df.groupBy("k").agg(pick.v.alias("v")).collect())
    assert got == {1: 5, 2: 1}
    pick2 = relational.first_in_order([("w", False, True), ("v", True, True)], {"v": "v"})
    assert dict(df.groupBy("k").agg(pick2.v.alias("v")).collect()) == {1: 6, 2: 1}


def test_key_violations_and_update_from(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (None, 2, "c"), (3, 3, "x"),
                                (3, 3, "y")], "k1 int, k2 int, v string")
    got = {(r["k1"], r["k2"]): (r["row_count"], r["distinct_rows"], r["has_null"])
           for r in relational.key_violations(df, ["k1", "k2"]).collect()}
    assert got == {(1, 1): (2, 1, False), (None, 2): (1, 1, True), (3, 3): (2, 2, False)}
    target = spark.createDataFrame([(1, "old", 10), (2, "old", 20)], "k int, v string, w int")
    source = spark.createDataFrame([(1, None)], "k int, v string")
    out = dict((r["k"], (r["v"], r["w"])) for r in
               relational.update_from(target, source, ["k"], {"v": "v"}).collect())
    assert out == {1: (None, 10), 2: ("old", 20)}


def test_sample_rows_is_seeded_and_without_replacement(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(100)], "v int")
    a = relational.sample_rows(df, 5, 42).collect()
    b = relational.sample_rows(df, 5, 42).collect()
    assert len(a) == 5 and sorted(a) == sorted(b)
    assert relational.sample_rows(df.limit(3), 5, 1).count() == 3


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "id int, a int, b double")
    rows = relational.unpivot_metrics(df, ["id"], ["a", "b"]).collect()
    assert sorted((r["metric"], r["value"]) for r in rows) == [("a", None), ("b", 2.5)]


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, B string")
    rows = [tuple(r) for r in relational.profile_columns(df).collect()]
    assert sorted(rows) == [(1, "a", "int", 2, 3), (2, "b", "string", 1, 3)]
