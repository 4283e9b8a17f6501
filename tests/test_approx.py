"""Approximate queries stay within their stated rank or relative error bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import country, ticks


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _per_capita(spark, root):
    rows = country.area_ratios(spark, root).select("gdp_per_capita").collect()
    return np.array([r[0] for r in rows if r[0] is not None])


def _rank_ok(values: np.ndarray, v: float, target: float, tol: float) -> bool:
    below = np.sum(values < v)
    upto = np.sum(values <= v) - 1
    return below - tol <= target <= upto + tol


def test_approx_quantiles_within_rank_bound(spark, root):
    x = _per_capita(spark, root)
    finite = np.sort(x[np.isfinite(x)])
    n = len(finite)
    for r in country.approx_gdp_per_capita_quantiles(spark, root).collect():
        assert r.value in set(finite.tolist())
        assert _rank_ok(finite, r.value, r.q * (n - 1), 0.01 * n)


def test_approx_cap_is_one_value_within_bound(spark, root):
    x = _per_capita(spark, root)
    finite = np.sort(x[np.isfinite(x)])
    rows = country.approx_cap_gdp_per_capita(spark, root).collect()
    caps = {r.cap for r in rows}
    assert len(caps) == 1
    cap = caps.pop()
    assert _rank_ok(finite, cap, 0.99 * (len(finite) - 1), 0.005 * len(finite))
    assert all(r.gdp_per_capita is None or r.gdp_per_capita <= cap for r in rows)


def test_approx_median_impute_within_bound(spark, root):
    areas = country.load_areas(spark, root).collect()
    got = {r.seq: r for r in country.approx_median_impute(spark, root).collect()}
    for c in country.REQUIRED:
        present = np.sort(np.array([r[c] for r in areas if r[c] is not None]))
        fills = {got[r.seq][c] for r in areas if r[c] is None}
        assert len(fills) == 1
        assert _rank_ok(present, fills.pop(), (len(present) - 1) / 2, 0.01 * len(present))
        assert all(got[r.seq][c] == r[c] for r in areas if r[c] is not None)


def test_approx_distinct_symbols_within_five_percent(spark, root):
    exact = {
        r.trade_date: r.n
        for r in ticks.load_ticks(spark, root)
        .select(ticks.utc_date("event_time").alias("trade_date"), "symbol")
        .groupBy("trade_date").agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    got = {r.trade_date: r.symbols for r in ticks.approx_distinct_symbols_per_day(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_daily_median_within_rank_bound(spark, root):
    prices = {}
    for r in ticks.dedup_ticks(ticks.load_ticks(spark, root)).collect():
        if r.price is not None:
            key = (r.symbol, r.event_time.date())
            prices.setdefault(key, []).append(r.price)
    for r in ticks.approx_tick_price_median_daily(spark, root).collect():
        vals = np.sort(np.array(prices[(r.symbol, r.trade_date)]))
        n = len(vals)
        assert _rank_ok(vals, r.median_price, (n - 1) / 2, max(1.0, 0.01 * n)), (r, n)
