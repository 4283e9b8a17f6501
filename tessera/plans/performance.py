"""How indices did: monthly records, how their returns move together, and the state of the market.

All start from the corrected export: of all lines with a name, a date and a close
above zero, the last one per index and date. Dates are text and sort as text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.operators.windows import keyed_window
from tessera.plans.market import KEYS, ORDER, load_bars
from tessera.session import materialize

#: Indices in a block when pairs are correlated.
BLOCK_INDICES = 64
MIN_COMMON_DATES = 30


def session_closes(bars: DataFrame) -> DataFrame:
    """``index_name``, ``trade_date``, ``close_px``: the last valid close of each session."""
    return (
        bars.where(F.col("index_name").isNotNull() & F.col("trade_date").isNotNull() & (F.col("close_px") > 0))
        .groupBy(*KEYS)
        .agg(F.max_by("close_px", ORDER).alias("close_px"))
    )


def monthly_performance(closes: DataFrame) -> DataFrame:
    """Per index and month: sessions, last close, return on the month before, deepest fall from the record.

    A fall is measured against the highest close so far. It is the deeper of two: the
    fall from the month's own high so far, and that of the month's lowest close from the
    record of earlier months. So each month is summed up by itself, and only one row
    per month is needed to carry the record through a history of any length.
    """
    month = Window.partitionBy("index_name", "month").orderBy("trade_date")
    months = (
        closes.withColumn("month", F.substring("trade_date", 1, 7))
        .withColumn("high", F.max("close_px").over(month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("index_name", "month")
        .agg(
            F.count("*").alias("sessions"),
            F.max_by("close_px", "trade_date").alias("close_px"),
            F.max("close_px").alias("top"),
            F.min("close_px").alias("bottom"),
            F.min(F.col("close_px") / F.col("high")).alias("dip"),
        )
    )
    history = Window.partitionBy("index_name").orderBy("month")
    record = F.max("top").over(history.rowsBetween(Window.unboundedPreceding, -1))
    return months.select(
        "index_name",
        "month",
        "sessions",
        "close_px",
        (F.col("close_px") / F.lag("close_px").over(history) - 1).alias("monthly_return"),
        (F.least("dip", F.col("bottom") / record) - 1).alias("max_drawdown"),
    )


def index_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly track record of each index."""
    return monthly_performance(session_closes(load_bars(spark, root)))


def _correlate(names_a: np.ndarray, a: np.ndarray, names_b: np.ndarray, b: np.ndarray, min_common: int, same: bool) -> dict[str, list]:
    """Correlations between rows of ``a`` and rows of ``b``; columns are dates, NaN where there is no return."""

    def centred(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = ~np.isnan(x)
        mean = np.nansum(x, axis=1, keepdims=True) / np.maximum(held.sum(axis=1, keepdims=True), 1)
        return np.where(held, x - mean, 0.0), held.astype(float)

    (x, has_x), (y, has_y) = centred(a), centred(b)
    n = has_x @ has_y.T
    wanted = n >= min_common
    if same:  # each pair once
        wanted &= np.triu(np.ones_like(wanted), 1)
    common = np.maximum(n, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x, square_y = x**2 @ has_y.T, has_x @ (y**2).T
    spread_x, spread_y = square_x - sum_x**2 / common, square_y - sum_y**2 / common
    with np.errstate(divide="ignore", invalid="ignore"):
        value = (x @ y.T - sum_x * sum_y / common) / np.sqrt(spread_x * spread_y)
    # Sums cannot tell a constant series from one that hardly moves, so such pairs are looked at again.
    flat = wanted & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))
    out = {"index_a": [], "index_b": [], "common_dates": [], "correlation": []}
    for i, j in zip(*np.nonzero(wanted)):
        r = value[i, j]
        if flat[i, j]:
            held = ~np.isnan(a[i]) & ~np.isnan(b[j])
            p, q = a[i, held], b[j, held]
            p, q = p - p.mean() if np.ptp(p) else None, q - q.mean() if np.ptp(q) else None
            r = None if p is None or q is None else p @ q / math.sqrt(p @ p) / math.sqrt(q @ q)
        first, second = sorted((names_a[i], names_b[j]))
        for key, v in zip(out, (first, second, int(n[i, j]), r if r is None else min(max(float(r), -1.0), 1.0))):
            out[key].append(v)
    return out


def return_correlations(closes: DataFrame, min_common: int = MIN_COMMON_DATES, block: int = BLOCK_INDICES) -> DataFrame:
    """Pearson correlation of the daily returns of every two indices with ``min_common`` dates in common.

    Indices are dealt to blocks of about ``block``; a task gets the returns of two blocks
    and correlates their pairs with a few matrix products. No task thus holds a whole
    date or all indices, and the returns are sent once per block, not once per pair.
    """
    series = Window.partitionBy("index_name").orderBy("trade_date")
    returns = materialize(
        closes.withColumn("r", F.col("close_px") / F.lag("close_px").over(series) - 1).where(F.col("r").isNotNull()).select(*KEYS, "r")
    )
    blocks = math.ceil(returns.select("index_name").distinct().count() / block) or 1
    own, other = F.pmod(F.xxhash64("index_name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = returns.withColumn("own", own).withColumn("other", other).select(
        F.least("own", "other").alias("lower"), F.greatest("own", "other").alias("upper"), "own", *KEYS, "r"
    )

    def correlate(rows: pa.Table) -> pa.Table:
        dates = rows["trade_date"].combine_chunks().dictionary_encode().indices.to_numpy()
        in_block, value = rows["own"].to_numpy(), rows["r"].to_numpy()
        sides = []
        for number in (rows["lower"][0].as_py(), rows["upper"][0].as_py()):
            mine = np.flatnonzero(in_block == number)
            names = rows["index_name"].take(pa.array(mine)).combine_chunks().dictionary_encode()
            matrix = np.full((len(names.dictionary), dates.max() + 1), np.nan)
            matrix[names.indices.to_numpy(), dates[mine]] = value[mine]
            sides += [names.dictionary.to_pylist(), matrix]
        found = _correlate(*sides, min_common, rows["lower"][0] == rows["upper"][0])
        return pa.table(found, pa.schema([("index_a", pa.string()), ("index_b", pa.string()), ("common_dates", pa.int64()), ("correlation", pa.float64())]))

    return dealt.groupBy("lower", "upper").applyInArrow(correlate, "index_a string, index_b string, common_dates long, correlation double")


def index_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns between every two indices."""
    return return_correlations(session_closes(load_bars(spark, root)))


def market_breadth(closes: DataFrame, lookback: int = 250) -> DataFrame:
    """Per date: rising and falling indices, new highs and lows over ``lookback`` sessions, and a composite.

    The composite starts at 100 and grows by each date's mean return over all indices.
    """
    # A new high or low needs a full lookback; one row per date and index enters the sums.
    day = F.regexp_replace("trade_date", "-", "").try_cast("long")

    def compare(rows: DataFrame, series: WindowSpec) -> DataFrame:
        before = series.rowsBetween(-lookback, -1)
        return rows.withColumns(
            {
                "previous": F.lag("close_px").over(series),
                "sessions": F.count("close_px").over(before),
                "high": F.max("close_px").over(before),
                "low": F.min("close_px").over(before),
            }
        )

    compared = keyed_window(closes, ["index_name"], ["trade_date"], day, lookback, compare)
    full = F.col("sessions") == lookback
    dates = compared.groupBy("trade_date").agg(
        F.count("*").alias("indices"),
        F.count_if(F.col("close_px") > F.col("previous")).alias("advancing"),
        F.count_if(F.col("close_px") < F.col("previous")).alias("declining"),
        F.count_if(full & (F.col("close_px") > F.col("high"))).alias("new_highs"),
        F.count_if(full & (F.col("close_px") < F.col("low"))).alias("new_lows"),
        F.avg(F.col("close_px") / F.col("previous") - 1).alias("mean_return"),
    )
    # One row per date is left, so a window over all of them is small.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.sum(F.log1p(F.coalesce("mean_return", F.lit(0.0)))).over(so_far)
    return dates.withColumn("composite", 100 * F.exp(growth))


def market_breadth_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily state of the whole market."""
    return market_breadth(session_closes(load_bars(spark, root)))
