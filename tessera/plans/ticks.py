"""Intraday trade feed (``price_ticks``): dedup, daily bars, tick indicators,
lateness and quality reports.

The feed arrives in ``tick_id`` order, which is not trade-time order; resent
messages are exact copies of an earlier row with the same ``tick_id``; one
symbol can carry a large share of all trades. Per-symbol ordered windows use
the chunked key window (``operators.windows``), so a hot symbol is spread over
many tasks, and every grouping aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arith import safe_divide
from tessera.operators.fill import DEFAULT_BUCKET_ROWS, ONE_BUCKET, fill_gaps, order_buckets
from tessera.operators.quality import (
    duplicate_key_check,
    missing_check,
    negative_check,
    validation_report,
)
from tessera.operators.timeseries import MARKET_MEASURES, with_market_measures, with_tick_measures
from tessera.session import read_table

TICK_COLUMNS = [
    "tick_id", "symbol", "event_time", "price", "size", "venue", "conditions", "ingest_time",
]
TRADE_ORDER = ["event_time", "tick_id"]
MICROS_PER_DAY = 86_400_000_000


def load_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The raw trade feed table."""
    return read_table(spark, root, "price_ticks")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def arrived_after_close(grace_hours: int = 24) -> Column:
    """True when a trade arrived more than ``grace_hours`` after its UTC day ended."""
    day_end = (F.floor(F.unix_micros("event_time") / MICROS_PER_DAY) + 1) * MICROS_PER_DAY
    return F.unix_micros("ingest_time") > day_end + F.lit(int(grace_hours) * 3_600_000_000)


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id``.

    Resent messages are exact copies of the original row, so removing equal
    rows removes exactly the resends. ``distinct`` plans as a hash aggregation
    with map-side combine (copies on one task collapse before the shuffle),
    where ``dropDuplicates(["tick_id"])`` would need sort-based ``first()``
    aggregates for the other columns. Project the needed columns first so the
    shuffle carries only them.
    """
    return ticks.distinct()


def tick_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feed without resent messages."""
    return dedup_ticks(load_ticks(spark, root)).select(*TICK_COLUMNS)


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and UTC day.

    Ticks with a null price are left out. Open and close are the first and last
    tick by ``(event_time, tick_id)``; ``min_by``/``max_by`` aggregate partially
    on every task, so a hot symbol-day never gathers its ticks in one place.
    """
    order = F.struct(*[F.col(c) for c in TRADE_ORDER])
    return (
        ticks.where(F.col("price").isNotNull())
        .withColumn("trade_date", utc_date("event_time"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.min_by("price", order).alias("open_px"),
            F.max("price").alias("high_px"),
            F.min("price").alias("low_px"),
            F.max_by("price", order).alias("close_px"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def tick_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close, volume and trade count per symbol, resends counted once."""
    return daily_bars(dedup_ticks(load_ticks(spark, root).select(
        "tick_id", "symbol", "event_time", "price", "size")))


def tick_vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price per symbol and day."""
    ticks = dedup_ticks(load_ticks(spark, root).select(
        "tick_id", "symbol", "event_time", "price", "size"))
    return (
        ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull())
        .withColumn("trade_date", utc_date("event_time"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.sum(F.col("price") * F.col("size")).alias("_value"),
            F.sum("size").alias("total_size"),
            F.count(F.lit(1)).alias("trade_count"),
        )
        .select("symbol", "trade_date", safe_divide("_value", "total_size").alias("vwap"),
                "total_size", "trade_count")
    )


def late_tick_report(spark: SparkSession, root: str, late_after_seconds: float = 60.0) -> DataFrame:
    """Trades arriving more than ``late_after_seconds`` after their trade time."""
    ticks = dedup_ticks(load_ticks(spark, root).select(
        "tick_id", "symbol", "event_time", "ingest_time"))
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        ticks.withColumn("trade_date", utc_date("event_time"))
        .withColumn("_delay", delay)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("tick_count"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_count"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def symbol_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: trades, traded size, first and last trade time, price range."""
    ticks = dedup_ticks(load_ticks(spark, root).select(
        "tick_id", "symbol", "event_time", "price", "size"))
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("size").alias("total_size"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def tick_checks() -> list:
    return [
        missing_check(TICK_COLUMNS, message=None),
        negative_check("price", name="negative_price", message=None),
        negative_check("size", name="negative_size", message=None),
        duplicate_key_check(["tick_id"], message=None),
    ]


def tick_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of the raw feed: gaps, negative price or size, resent ids."""
    report = validation_report(load_ticks(spark, root), tick_checks())
    return report.select("position", "check", "violations", "passed")


def _priced_ticks(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ticks(load_ticks(spark, root).select(
        "tick_id", "symbol", "event_time", "price")).where(F.col("price").isNotNull())


def tick_measures(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility and moving average of every priced trade.

    Busy symbols are found on the feed as it came, which saves a second removal of copies.
    """
    return with_tick_measures(
        _priced_ticks(spark, root), "symbol", TRADE_ORDER, F.unix_micros("event_time"), "price",
        plan_from=load_ticks(spark, root),
    )


def tick_returns(spark: SparkSession, root: str) -> DataFrame:
    """Price change against the symbol's previous priced tick, in trade-time order."""
    return tick_measures(spark, root).select("tick_id", "symbol", "event_time", "tick_return")


def tick_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the last 30 tick returns per symbol."""
    return tick_measures(spark, root).select("tick_id", "symbol", "event_time", "volatility_30")


def tick_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last 30 trade prices per symbol."""
    return tick_measures(spark, root).select("tick_id", "symbol", "event_time", "moving_avg_30")


def tick_forward_fill_price(spark: SparkSession, root: str) -> DataFrame:
    """Missing prices filled from the symbol's previous priced tick.

    The fill runs per (symbol, time bucket) and carries each bucket's last
    price into the next. Buckets are cut from the whole feed's time range, so
    a hot symbol is spread over as many tasks as its share of the feed needs.
    """
    feed = load_ticks(spark, root).select("tick_id", "symbol", "event_time", "price")
    return fill_gaps(dedup_ticks(feed), TRADE_ORDER, ["price"], partition_by=["symbol"],
                     order_value=F.unix_micros("event_time"), edges_from=feed)


def bad_prints(feed: DataFrame, tolerance: float = 0.1, target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Trades priced at zero or below, or out of line with both trades around them.

    ``previous_price`` and ``next_price`` are the symbol's nearest prices above zero in
    trade-time order, however far away. Out of line means more than ``tolerance`` above
    the higher or below the lower one, so a lasting move to a new level is no bad print.
    """
    ticks = feed.select("tick_id", "symbol", "event_time", "price")
    sound = F.when(F.col("price") > 0, F.col("price"))
    beside = ticks.withColumns({"previous_price": sound, "next_price": sound})
    time = F.unix_micros("event_time")
    bucket = order_buckets(beside, time, target_rows)
    found = dedup_ticks(beside)
    for column, direction in (("previous_price", "forward"), ("next_price", "backward")):
        found = fill_gaps(found, TRADE_ORDER, [column], ["symbol"], direction, bucket if bucket is not None else ONE_BUCKET, edges_from=beside, own=False)
    both = F.col("previous_price").isNotNull() & F.col("next_price").isNotNull()
    high = F.col("price") > F.greatest("previous_price", "next_price") * (1 + tolerance)
    low = F.col("price") < F.least("previous_price", "next_price") * (1 - tolerance)
    return found.where((F.col("price") <= 0) | (both & (high | low)))


def tick_bad_prints(spark: SparkSession, root: str) -> DataFrame:
    """Single trades that would spoil bars, returns and volatility."""
    return bad_prints(load_ticks(spark, root))


def bar_checks() -> list:
    return [
        missing_check(["symbol", "trade_date", "open_px", "high_px", "low_px", "close_px",
                       "volume", "trade_count"]),
        *[negative_check(c) for c in ("open_px", "high_px", "low_px", "close_px")],
        duplicate_key_check(["symbol", "trade_date"], message="Error: Duplicate bars detected."),
    ]


def bar_indicators(bars: DataFrame, plan_from: DataFrame | None = None) -> DataFrame:
    """The six market measures over daily bars, per symbol in date order.

    ``plan_from`` may give the bars' symbols and dates where these are cheaper to
    find than the bars.
    """
    out = with_market_measures(
        bars.select("symbol", "trade_date", "close_px"),
        key="symbol",
        order_by=["trade_date"],
        order_value=F.unix_date("trade_date"),
        close="close_px",
        plan_from=plan_from,
    )
    return out.select("symbol", "trade_date", *MARKET_MEASURES)


def tick_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """Market indicators on daily bars built from the trade feed."""
    days = load_ticks(spark, root).select("symbol", utc_date("event_time").alias("trade_date")).distinct()
    return bar_indicators(tick_daily_bars(spark, root), plan_from=days)


def approx_distinct_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct traded symbols per UTC day (HyperLogLog++, 1% error)."""
    return (
        load_ticks(spark, root)
        .select(utc_date("event_time").alias("trade_date"), "symbol")
        .groupBy("trade_date")
        .agg(F.approx_count_distinct("symbol", rsd=0.01).alias("symbols"))
    )


def approx_tick_price_median_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median trade price per symbol and day (rank error below 1%)."""
    return (
        _priced_ticks(spark, root)
        .withColumn("trade_date", utc_date("event_time"))
        .groupBy("symbol", "trade_date")
        .agg(F.percentile_approx("price", 0.5, 10_000).alias("median_price"))
    )


def tick_bars_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the daily bars built from the feed: missing cells, negative
    prices, repeated symbol-day keys (the report the tick indicator job writes)."""
    return validation_report(tick_daily_bars(spark, root), bar_checks())


def trades_after_close(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades that arrived more than a day after their UTC day ended,
    the ones a streaming daily-bar job would have to quarantine."""
    return dedup_ticks(load_ticks(spark, root)).where(arrived_after_close()).select(*TICK_COLUMNS)
