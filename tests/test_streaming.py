"""Streaming jobs over a small made-up feed, stopped and restarted once."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from tessera.plans import market
from tessera.streaming import bars as bar_stream

FEED_SCHEMA = (
    "tick_id long, symbol string, event_time timestamp, price double, size double, venue string, "
    "conditions array<string>, ingest_time timestamp"
)


def _made_up_feed(n=1200, seed=3):
    # Invented trades for the test: copies, late arrivals, gaps and a bad print.
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1, 13, 30)
    rows = []
    for i in range(n):
        event = start + dt.timedelta(minutes=7 * i + rng.randrange(0, 5))
        delay = dt.timedelta(seconds=rng.randrange(0, 30))
        if rng.random() < 0.05:
            delay = dt.timedelta(hours=rng.choice([2, 30, 60]))
        price = None if rng.random() < 0.03 else round(rng.uniform(10, 20), 2)
        if i == 17:
            price = -1.0
        rows.append((i, rng.choice(["KVR", "KVR", "ABC", "XYZ"]), event, price,
                     None if rng.random() < 0.02 else float(rng.choice([100, 200])),
                     rng.choice(["ALPX", None]), None if rng.random() < 0.8 else ["W"], event + delay))
    rows.sort(key=lambda r: r[7])
    copies = [rows[i] for i in rng.sample(range(len(rows)), 20)]
    return rows + copies


def _write_files(spark, rows, folder, files):
    os.makedirs(folder, exist_ok=True)
    chunk = (len(rows) + files - 1) // files
    paths = []
    for k in range(files):
        part = os.path.join(folder, f"staging-{k}")
        spark.createDataFrame(rows[k * chunk:(k + 1) * chunk], FEED_SCHEMA).coalesce(1).write.parquet(part)
        paths.append(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")))
    return paths


def _stage(paths, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths, start=start):
        dst = os.path.join(folder, f"part-{i:04d}.parquet")
        with open(p, "rb") as src, open(dst, "wb") as out:
            out.write(src.read())
        t = time.time() - 1000 + i
        os.utime(dst, (t, t))


def _wait(qs):
    for q in qs:
        q.awaitTermination()
        assert q.exception() is None


def test_bar_returns_stream_equals_batch(spark, data_dir, out_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.001"))
    staging = os.path.join(out_dir, "staging")
    bars.repartitionByRange(4, "seq").sortWithinPartitions("seq").write.parquet(staging)
    parts = sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))
    inp, out, ckpt = (os.path.join(out_dir, k) for k in ("input", "out", "ckpt"))
    for phase, chunk in enumerate((parts[:2], parts[2:])):
        _stage(chunk, inp, 2 * phase)
        stream = spark.readStream.schema(bars.schema).option("maxFilesPerTrigger", 1).parquet(inp)
        _wait([bar_stream.start_bar_returns(stream, out, ckpt)])
    got = bar_stream.read_bar_returns(spark, out)
    expected = market.indicators(bars, ["daily_return", "weekly_return"])
    diff = got.alias("g").join(expected.alias("e"), "seq", "full").where(
        ~F.col("g.daily_return").eqNullSafe(F.col("e.daily_return"))
        | ~F.col("g.weekly_return").eqNullSafe(F.col("e.weekly_return"))
    )
    assert got.count() == bars.count() and diff.count() == 0
