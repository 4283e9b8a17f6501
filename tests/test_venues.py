"""Trades find their reference price across buckets of any size."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tessera.operators import fill
from tessera.plans import venues


def test_reference_prices_in_buckets_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(fill, "MIN_BUCKET_ROWS", 5)
    rng, rows, start = random.Random(4), [], dt.datetime(2024, 1, 2, 22)
    for i in range(500):  # made-up trades: many share a time, and long runs stay on one venue
        venue = rng.choice("ABC") if i % 90 < 30 else rng.choice("AAAAAAAAAAAAAAAAAAB")
        time = start + dt.timedelta(minutes=rng.randrange(0, 240, 2))
        rows.append((i, "KVR" if i % 4 else "ABC", time, rng.choice([None, 0.0, *[90.0 + i % 20] * 9]), rng.choice([None, *[venue] * 9])))
    rows.append((500, "ONE", start, 5.0, "A"))
    feed = spark.createDataFrame(rows + rows[::7], "tick_id long, symbol string, event_time timestamp, price double, venue string")

    sound = [r for r in rows if r[4] and r[3]]
    premiums, trades = defaultdict(list), defaultdict(int)
    for _, symbol, time, price, venue in sound:
        trades[symbol, venue] += 1
        before = [r for r in sound if r[1] == symbol and r[4] != venue and r[2] < time and r[2].date() == time.date()]
        if before:
            premiums[symbol, venue].append(price / max(before, key=lambda r: (r[2], r[0]))[3] - 1)
    for target in (9, 60, 10_000):
        got = venues.venue_comparison(feed, target_rows=target).collect()
        assert {(r.symbol, r.venue): r.trades for r in got} == trades
        for r in got:
            found = premiums[r.symbol, r.venue]
            assert r.compared_trades == len(found)
            if found:
                assert r.mean_premium == pytest.approx(sum(found) / len(found))
                assert r.mean_gap == pytest.approx(sum(map(abs, found)) / len(found))
            else:
                assert r.mean_premium is None and r.mean_gap is None
