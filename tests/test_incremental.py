"""The incremental market run ends equal to a full recompute; repeats are no-ops."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from compare import values_equal
from tessera.plans import market
from tessera.plans.incremental import MarketHistory


def test_three_batches_equal_full_run(spark, data_dir, out_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.01"))
    cuts = [r[0] for r in bars.agg(F.percentile_approx("seq", [0.3, 0.7])).collect()][0]
    batches = [
        bars.where(F.col("seq") < cuts[0]),
        bars.where((F.col("seq") >= cuts[0]) & (F.col("seq") < cuts[1])),
        bars.where(F.col("seq") >= cuts[1]),
    ]
    history = MarketHistory(spark, os.path.join(out_dir, "state"))
    for b in batches:
        assert history.append(b) is not None
    assert history.append(batches[-1]) is None
    assert history.append(bars) is None

    got = {r.seq: r for r in history.indicators().collect()}
    full = {r.seq: r for r in market.indicators(market.clean_prices(bars)).collect()}
    assert got.keys() == full.keys()
    for seq, row in full.items():
        for c in row.__fields__:
            assert values_equal(got[seq][c], row[c]), (seq, c, got[seq][c], row[c])
    history_rows = history.read("history").count()
    assert history_rows == bars.count()


def test_late_lines_are_worked_in(spark, data_dir, out_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.001"))
    late = F.col("seq") % 7 == 3
    low, high = bars.agg(F.percentile_approx("seq", [0.4, 0.7])).collect()[0][0]
    history = MarketHistory(spark, os.path.join(out_dir, "state"))
    history.append(bars.where((F.col("seq") < low) & ~late))
    # Late lines together with new ones, then a usual batch, then a repeat.
    assert history.append(bars.where(F.col("seq") < high)) is not None
    assert not history.append(bars.where(F.col("seq") >= high)).late
    assert history.append(bars) is None
    assert [c.late for c in history.commits()] == [False, True, False, False]

    got = {r.seq: r for r in history.indicators().collect()}
    full = {r.seq: r for r in market.indicators(market.clean_prices(bars)).collect()}
    assert history.indicators().count() == len(full) and got.keys() == full.keys()
    assert all(values_equal(got[s][c], row[c]) for s, row in full.items() for c in row.__fields__)


def _made_up_line(seq: int, rng: random.Random):
    # Invented prices for the test: gaps in every column, and an index that ends early.
    name = rng.choice(["A", "B", "C"] + ["D"] * (seq < 60) + [None])
    return (seq, name, rng.choice([f"2024-{seq:04d}", None]), rng.choice([None, float(rng.randrange(1, 50))]), rng.choice([None] * 9 + [1.0]))


def test_late_lines_change_only_what_they_reach(spark, out_dir):
    rng = random.Random(5)
    rows = [_made_up_line(seq, rng) for seq in range(400)]
    make = lambda part: spark.createDataFrame(part, "seq long, index_name string, trade_date string, close_px double, rare double")
    history = MarketHistory(spark, os.path.join(out_dir, "state"))
    # The first of all, one inside, one that ends a batch and one among the last.
    late = [[57], [0], [149, 298]]
    for part in (rows[:150], rows[150:300]):
        history.append(make([r for r in part if r[0] not in sum(late, [])]))
    commits = [history.append(make([rows[seq] for seq in part])) for part in late]
    assert all(c.late for c in commits)
    history.append(make(rows[300:]))

    bars = make(rows)
    cleaned = market.clean_prices(bars)
    for table, full in (("lines", bars), ("history", cleaned), ("indicators", market.indicators(cleaned))):
        got, expected = (sorted(df.collect(), key=lambda r: r.seq) for df in (history.read(table), full))
        assert len(got) == len(expected)
        assert all(values_equal(g[c], e[c]) for g, e in zip(got, expected) for c in e.__fields__), table
    assert spark.read.parquet(history._path("indicators", commits[0])).count() < 200


def test_uncommitted_attempt_is_ignored_and_redone(spark, data_dir, out_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.001"))
    median = bars.agg(F.percentile_approx("seq", 0.5)).collect()[0][0]
    first, second = bars.where(F.col("seq") < median), bars.where(F.col("seq") >= median)
    state = os.path.join(out_dir, "state")
    history = MarketHistory(spark, state)
    history.append(first)
    # A crashed run of the second batch: output written, no commit record.
    stray = os.path.join(state, "indicators", "batch=1", "attempt=crashed")
    market.indicators(market.clean_prices(second)).write.parquet(stray)
    assert history.indicators().count() == first.count()
    assert history.append(second) is not None
    got = {r.seq: r for r in history.indicators().collect()}
    full = {r.seq: r for r in market.indicators(market.clean_prices(bars)).collect()}
    assert got.keys() == full.keys()
    assert all(values_equal(got[s]["30_day_moving_avg"], full[s]["30_day_moving_avg"]) for s in full)


def test_a_stopped_commit_does_not_block_later_runs(spark, data_dir, out_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.001"))
    state = os.path.join(out_dir, "state")
    os.makedirs(os.path.join(state, "_commits", "batch=0", "_temporary", "0"))
    history = MarketHistory(spark, state)
    assert history.indicators() is None
    assert history.append(bars) is not None
    assert history.indicators().count() == bars.count()
