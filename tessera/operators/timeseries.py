"""Returns, rolling volatility and moving averages over ordered series.

Positions count rows, not calendar days: "weekly" is five rows back. Rolling
statistics need a full frame of finite values (infinities count as missing),
and standard deviations use the sample divisor ``n - 1``. Rows whose series
key is null get null measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tessera.functions.arith import finite_or_null, ratio_minus_one
from tessera.operators.windows import DEFAULT_SEGMENT_ROWS, keyed_window

# Output names of the six market measures, in the order the joined table uses.
MARKET_MEASURES = [
    "daily_return",
    "weekly_return",
    "7_day_volatility",
    "30_day_volatility",
    "7_day_moving_avg",
    "30_day_moving_avg",
]


def _key_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_lags(d: DataFrame, c: str, periods: list[int], w: WindowSpec) -> DataFrame:
    """Add ``_lag{p}`` columns holding ``c`` from ``p`` rows earlier."""
    return d.withColumns({f"_lag{p}": F.lag(c, p).over(w) for p in periods})


def rolling_mean(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Mean of the last ``n`` rows; null unless all ``n`` values are finite."""
    c = finite_or_null(c)
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def rolling_std(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation of the last ``n`` rows; null unless all finite."""
    c = finite_or_null(c)
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.stddev_samp(c).over(frame))


def add_market_measures(d: DataFrame, w: WindowSpec, keyed: Column, close: str, names: dict[str, str]) -> DataFrame:
    """Add the market measures of ``close`` over ``w``; ``names`` maps each to its output column."""
    d = with_lags(d, close, [1, 5], w)
    d = d.withColumn("_daily", ratio_minus_one(F.col(close), F.col("_lag1")))
    cols = {
        "daily_return": F.col("_daily"),
        "weekly_return": ratio_minus_one(F.col(close), F.col("_lag5")),
        "7_day_volatility": rolling_std("_daily", 7, w),
        "30_day_volatility": rolling_std("_daily", 30, w),
        "7_day_moving_avg": rolling_mean(close, 7, w),
        "30_day_moving_avg": rolling_mean(close, 30, w),
    }
    return d.withColumns(
        {name: F.when(keyed, cols[m]).cast("double") for m, name in names.items()}
    ).drop("_daily", "_lag1", "_lag5")


def with_market_measures(
    df: DataFrame,
    key: str,
    order_by: list[str],
    order_value: Column,
    close: str,
    measures: list[str] | None = None,
    target_rows: int = DEFAULT_SEGMENT_ROWS,
    plan_from: DataFrame | None = None,
) -> DataFrame:
    """Add the six market measures per ``key`` in ``order_by`` order.

    daily and weekly returns are 1- and 5-row percentage changes of ``close``;
    volatilities are rolling sample standard deviations of the daily return
    over 7 and 30 rows; moving averages are rolling means of ``close`` over 7
    and 30 rows. ``measures`` selects a subset. All six share one window
    partitioning, so Spark plans one shuffle for them. ``plan_from`` is passed
    to ``keyed_window`` for finding hot keys.
    """
    measures = list(measures or MARKET_MEASURES)
    unknown = set(measures) - set(MARKET_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    def compute(d: DataFrame, w: WindowSpec) -> DataFrame:
        return add_market_measures(d, w, _key_present([key]), close, {m: m for m in measures})

    # The 30-row volatility looks 30 prices back (29 returns, each one more).
    return keyed_window(df, [key], order_by, order_value, 30, compute, target_rows, plan_from)


def with_tick_measures(
    df: DataFrame,
    key: str,
    order_by: list[str],
    order_value: Column,
    price: str,
    target_rows: int = DEFAULT_SEGMENT_ROWS,
    plan_from: DataFrame | None = None,
) -> DataFrame:
    """Tick-level return, 30-tick volatility and 30-tick moving average per key.

    ``moving_avg_30`` needs 30 present prices (the frame is full); nulls are
    expected to be filtered out by the caller. ``plan_from`` is passed to
    ``keyed_window`` for finding hot keys.
    """

    def compute(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = with_lags(d, price, [1], w)
        d = d.withColumn("tick_return", ratio_minus_one(F.col(price), F.col("_lag1"))).drop("_lag1")
        frame = w.rowsBetween(-29, 0)
        return d.withColumns({
            "volatility_30": rolling_std("tick_return", 30, w),
            "moving_avg_30": F.when(
                F.count(F.col(price)).over(frame) == 30, F.avg(price).over(frame)
            ),
        })

    return keyed_window(df, [key], order_by, order_value, 30, compute, target_rows, plan_from)
