"""Plan shapes that matter at scale: no unpartitioned windows over whole tables,
small sides broadcast, no Python in the hot path, pruned scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.features import add_share_of_group
from tessera.operators.fill import fill_gaps
from tessera.plans import market, ticks
from tessera.operators.timeseries import with_tick_measures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_fill_never_windows_the_whole_table_in_one_partition(spark, data_dir):
    bars = market.load_bars(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(fill_gaps(bars, "seq", target_rows=500))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning(_fill_bucket" in plan
    assert "BroadcastHashJoin" in plan


def test_hot_key_windows_partition_by_chunk(spark, data_dir):
    priced = ticks._priced_ticks(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(with_tick_measures(priced, "symbol", ticks.TRADE_ORDER, F.unix_micros("event_time"),
                                    "price", target_rows=1000))
    assert "hashpartitioning(symbol#" in plan and "_seg_chunk" in plan


def test_group_share_broadcasts_the_totals(spark, data_dir):
    from tessera.plans import country

    areas = country.load_areas(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(add_share_of_group(areas, "gdp", ["region"], "share"))
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = ticks.tick_vwap_daily(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "venue" not in scan and "conditions" not in scan and "ingest_time" not in scan


def test_no_python_udfs_in_batch_queries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for fn in (market.market_indicators_job, market.join_indicators, ticks.tick_indicators_job,
               ticks.tick_returns, ticks.tick_forward_fill_price):
        plan = _plan(fn(spark, root))
        assert "PythonUDF" not in plan and "EvalPython" not in plan
