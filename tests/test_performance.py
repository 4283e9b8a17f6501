"""Track records, correlations and bad prints, cut into very small pieces."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from compare import compare
from tessera.operators import fill
from tessera.plans import performance, reference_sql, ticks
from tessera.plans.market import load_bars


def test_correlation_blocks_of_any_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    closes = performance.session_closes(load_bars(spark, root))
    for block in (1, 3):
        assert compare(performance.return_correlations(closes, block=block), root, reference_sql("index_return_correlation")) == []


def test_correlation_of_constant_and_scaled_series(spark):
    # Made-up closes: B is A times ten, C doubles every day, D hardly moves.
    rows = []
    for i in range(40):
        close = 100.0 + (i * 7) % 11
        rows += [("A", f"{i:03d}", close), ("B", f"{i:03d}", close * 10), ("C", f"{i:03d}", 2.0**i), ("D", f"{i:03d}", 1e6 + i % 2)]
    closes = spark.createDataFrame(rows, "index_name string, trade_date string, close_px double")
    got = {(r.index_a, r.index_b): r.correlation for r in performance.return_correlations(closes).collect()}
    assert len(got) == 6 and abs(got["A", "B"] - 1) < 1e-12
    assert got["A", "C"] is None and got["C", "D"] is None and abs(got["A", "D"]) <= 1


def test_bad_prints_beyond_long_runs_of_unusable_prices(spark, monkeypatch):
    """Neighbours are found across many buckets, whose edges fall into such runs."""
    monkeypatch.setattr(fill, "MIN_BUCKET_ROWS", 5)
    rng, start, rows = random.Random(2), dt.datetime(2024, 1, 2, 14), []
    for i in range(600):  # made-up trades
        price = round(rng.uniform(95, 105), 2)
        if i % 97 < 60:
            price = rng.choice([None, 0.0, -1.0])
        elif i % 29 == 0:
            price *= 2
        rows.append((i, "KVR" if i % 5 else "ABC", start + dt.timedelta(seconds=i // 3), price))
    feed = spark.createDataFrame(rows + rows[::50], "tick_id long, symbol string, event_time timestamp, price double")

    expected = set()
    for symbol in ("KVR", "ABC"):
        own = sorted((r for r in rows if r[1] == symbol), key=lambda r: (r[2], r[0]))
        for i, (tick, _, _, price) in enumerate(own):
            before = next((r[3] for r in reversed(own[:i]) if r[3] and r[3] > 0), None)
            after = next((r[3] for r in own[i + 1 :] if r[3] and r[3] > 0), None)
            if price is not None and (price <= 0 or (before and after and (price > max(before, after) * 1.1 or price < min(before, after) * 0.9))):
                expected.add((tick, before, after))
    assert len([e for e in expected if rows[e[0]][3] > 0]) > 3
    for target in (7, 40, 10_000):
        got = ticks.bad_prints(feed, target_rows=target)
        assert {(r.tick_id, r.previous_price, r.next_price) for r in got.collect()} == expected
    scaled = ticks.bad_prints(feed.withColumn("price", F.col("price") * 4), target_rows=40)
    assert {r.tick_id for r in scaled.collect()} == {e[0] for e in expected}
