"""Properties of the scalable operators: they equal their single-task definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.fill import fill_gaps
from tessera.operators.quantiles import exact_quantile
from tessera.operators.timeseries import with_tick_measures
from tessera.operators.features import add_share_of_group


def _random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(1, 10 * n), n):
        key = rng.choice(["A", "B", "C", None]) if rng.random() < 0.95 else None
        x = None if rng.random() < 0.4 else rng.uniform(-5, 5)
        y = None if rng.random() < 0.7 else rng.choice(["p", "q", "r"])
        rows.append((seq, key, x, y))
    return rows


SCHEMA = "seq long, key string, x double, y string"


def _single_window_fill(df, keys, forward):
    order = F.col("seq").asc() if forward else F.col("seq").desc()
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cols = [c for c in ("x", "y") + (("key",) if not keys else ()) if c in df.columns]
    out = df.select("seq", *[c for c in df.columns if c != "seq" and c not in cols],
                    *[F.last(c, True).over(w).alias(c) for c in cols])
    if keys:
        orig = df.select("seq", *[F.col(c).alias(f"o_{c}") for c in cols])
        out = out.join(orig, "seq").select(
            "seq", "key", *[F.when(F.col("key").isNotNull(), F.col(c)).otherwise(F.col(f"o_{c}")).alias(c) for c in cols]
        )
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("forward", [True, False])
def test_bucketed_fill_equals_single_window(spark, seed, keys, forward):
    df = spark.createDataFrame(_random_rows(seed), SCHEMA)
    direction = "forward" if forward else "backward"
    cols = ["x", "y"] if keys else None
    bucketed = fill_gaps(df, "seq", cols, partition_by=keys, direction=direction, target_rows=37)
    single = _single_window_fill(df, keys, forward)
    a = sorted(tuple(r[c] for c in ("seq", "key", "x", "y")) for r in bucketed.collect())
    b = sorted(tuple(r[c] for c in ("seq", "key", "x", "y")) for r in single.collect())
    assert a == b


def test_fill_is_idempotent_and_keeps_values(spark):
    df = spark.createDataFrame(_random_rows(3), SCHEMA)
    once = fill_gaps(df, "seq", target_rows=50)
    twice = fill_gaps(once, "seq", target_rows=50)
    assert sorted(once.collect()) == sorted(twice.collect())
    orig = {r.seq: r for r in df.collect()}
    for r in once.collect():
        if orig[r.seq].x is not None:
            assert r.x == orig[r.seq].x


def test_chunked_key_windows_equal_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        sym = "HOT" if rng.random() < 0.6 else rng.choice(["S1", "S2", "S3"])
        rows.append((i, sym, 1_700_000_000_000_000 + rng.randrange(0, 10**9), rng.uniform(1, 100)))
    df = spark.createDataFrame(rows, "tick_id long, symbol string, t long, price double").withColumn(
        "event_time", F.timestamp_micros("t")
    )
    order = ["event_time", "tick_id"]
    chunked = with_tick_measures(df, "symbol", order, F.col("t"), "price", target_rows=200)
    plain = with_tick_measures(df, "symbol", order, F.col("t"), "price")
    cols = ["tick_id", "tick_return", "volatility_30", "moving_avg_30"]
    a = sorted(tuple(r[c] for c in cols) for r in chunked.collect())
    b = sorted(tuple(r[c] for c in cols) for r in plain.collect())
    assert len(a) == 3000
    for x, y in zip(a, b):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-9 * max(1.0, abs(v))


@pytest.mark.parametrize("q", [0.0, 0.01, 0.5, 0.99, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.lognormal(0, 2, 5000), np.full(300, 3.0), [np.inf, -np.inf]])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame(
        [(int(g), float(v)) for g, v in zip(groups, values)] + [(0, None)], "g int, x double"
    )
    got = exact_quantile(df, "x", q, max_values_per_group=200).collect()[0]
    finite_expected = np.quantile(values, q) if 0 < q < 1 else (values.min() if q == 0 else values.max())
    assert got.value_count == len(values)
    assert got.quantile == pytest.approx(finite_expected, rel=1e-12)
    by = {r.g: r.quantile for r in exact_quantile(df, "x", q, by=["g"], max_values_per_group=100).collect()}
    for g in range(3):
        vals = values[groups == g]
        exp = np.quantile(vals, q) if 0 < q < 1 else (vals.min() if q == 0 else vals.max())
        assert by[g] == pytest.approx(exp, rel=1e-12)


def test_shares_sum_to_one(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["N", "S", " n", None]), rng.choice([None, rng.uniform(0, 100)])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, region string, gdp double")
    out = add_share_of_group(df, "gdp", ["region"], "share")
    sums = {r.region: r.s for r in out.groupBy("region").agg(F.sum("share").alias("s")).collect()}
    for region, s in sums.items():
        if region is None:
            assert s is None
        else:
            assert s == pytest.approx(1.0)


def test_market_indicators_plan_is_native_with_one_shuffle(spark, data_dir):
    from tessera.plans import market

    df = market.indicators(market.load_bars(spark, f"{data_dir}/sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_exact_quantile_mixes_small_and_large_groups(spark):
    rng = np.random.default_rng(5)
    big = rng.normal(0, 1, 4000)
    rows = [("big", float(v)) for v in big]
    smalls = {f"s{i}": rng.normal(i, 1, rng.integers(1, 40)) for i in range(60)}
    rows += [(g, float(v)) for g, vals in smalls.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.value_count, r.quantile) for r in
           exact_quantile(df, "x", 0.9, by=["g"], max_values_per_group=500).collect()}
    expected = {"big": big, **smalls}
    assert got.keys() == expected.keys()
    for g, vals in expected.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(np.quantile(vals, 0.9), rel=1e-12)


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    import os

    from tessera.plans import market

    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.01"))
    base = sorted(market.indicators(market.clean_prices(bars)).collect())
    shuffled = bars.repartition(7, F.rand(seed=3))
    again = sorted(market.indicators(market.clean_prices(shuffled)).collect())
    assert len(base) == len(again)
    for a, b in zip(base, again):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1.0, abs(y))


def test_split_plan_from_another_frame_changes_nothing(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2500):
        key = rng.choice(["H1", "H1", "H2", "c", None])
        rows.append((i, key, float(rng.randint(1, 50))))
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    from tessera.operators.windows import keyed_window

    def compute(d, w):
        return d.withColumns({"prev": F.lag("v", 3).over(w), "m": F.avg("v").over(w.rowsBetween(-4, 0))})

    plain = sorted(keyed_window(df, ["k"], ["seq"], F.col("seq"), 4, compute).collect(), key=lambda r: r.seq)
    # Hot keys looked up on another frame with the same keys, and a chunk size
    # that splits both hot keys: the result must not change.
    other = df.select("seq", "k")
    split = sorted(keyed_window(df, ["k"], ["seq"], F.col("seq"), 4, compute,
                                target_rows=150, plan_from=other).collect(), key=lambda r: r.seq)
    assert len(plain) == len(split) == 2500
    for a, b in zip(plain, split):
        assert a.seq == b.seq and a.prev == b.prev
        assert (a.m is None and b.m is None) or abs(a.m - b.m) < 1e-9


def test_exact_quantile_of_tied_values_and_null_groups(spark):
    rows = [(None, 5.0)] * 400 + [("a", 1.0)] * 300 + [("a", 2.0)] * 301 + [("b", float(i)) for i in range(500)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.value_count, r.quantile) for r in exact_quantile(df, "v", 0.5, by=["g"], max_values_per_group=50).collect()}
    assert got == {None: (400, 5.0), "a": (601, 2.0), "b": (500, 249.5), "c": (1, 7.0)}


def test_chunks_follow_row_counts_not_order_values(spark):
    from tessera.operators.windows import keyed_window

    # One stray early value; half of the rows have no key.
    rows = [("k", -(10**9))] + [("k", i) for i in range(3999)] + [(None, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, t long")
    sizes = []

    def compute(d, w):
        sizes.extend(r[0] for r in d.withColumn("n", F.count("*").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select("n").distinct().collect())
        return d.withColumn("before", F.lag("t").over(w))

    out = keyed_window(df, ["k"], ["t"], F.col("t"), 3, compute, target_rows=100)
    assert max(sizes) < 300
    got = {r.t: r.before for r in out.where("k is not null").collect()}
    assert got == {-(10**9): None, 0: -(10**9)} | {i: i - 1 for i in range(1, 3999)}
    assert out.count() == len(rows)


def test_exact_quantile_of_very_many_large_groups(spark, monkeypatch):
    from tessera.operators import quantiles

    monkeypatch.setattr(quantiles, "collect_bounded", lambda df: None)
    rows = [(None, 5.0)] * 40 + [("a", 1.0)] * 30 + [("a", 2.0)] * 30 + [("b", float(i)) for i in range(51)] + [("c", 7.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.value_count, r.quantile) for r in exact_quantile(df, "v", 0.5, by=["g"]).collect()}
    assert got == {None: (40, 5.0), "a": (60, 1.5), "b": (51, 25.0), "c": (1, 7.0)}


@pytest.mark.parametrize("target_rows", [30, 400])
def test_fill_buckets_follow_row_counts_not_order_values(spark, target_rows):
    from tessera.operators.fill import fill_gaps, order_buckets

    # One stray early value; gaps longer than a bucket.
    rows = [(-(10**9), 0.5)] + [(i, float(i) if i % 1000 == 7 else None) for i in range(4000)]
    df = spark.createDataFrame(rows, "t long, v double")
    sizes = [r["count"] for r in df.groupBy(order_buckets(df, "t", target_rows)).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 3 * target_rows
    got = {r.t: r.v for r in fill_gaps(df, "t", target_rows=target_rows).collect()}
    assert got == {-(10**9): 0.5} | {i: 0.5 if i < 7 else float((i - 7) // 1000 * 1000 + 7) for i in range(4000)}
