"""Trading venues compared by price: each trade against the latest one elsewhere.

A trade's reference is the symbol's latest earlier trade of the same UTC day on another
venue. One ordered pass finds it: the trade just before is the reference if its venue
differs; otherwise that trade's own "latest one elsewhere" is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.fill import DEFAULT_BUCKET_ROWS, order_buckets
from tessera.plans.ticks import TRADE_ORDER, dedup_ticks, load_ticks, utc_date


def with_price_elsewhere(rows: DataFrame, keys: list[str], time: str, output: str) -> DataFrame:
    """Add the latest price on another venue at a strictly earlier ``time``, per ``keys``.

    Of several at that time the last one in trade order counts. ``time`` never
    decreases in trade order.
    """
    w = Window.partitionBy(*keys).orderBy(*dict.fromkeys([time, *TRADE_ORDER]))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.struct(*(F.lag(c).over(w).alias(c) for c in ("venue", "price", time)))
    rows = rows.withColumn("_before", before)
    other_venue = F.when(F.col("_before.venue") != F.col("venue"), F.col("_before.price"))
    rows = rows.withColumn("_elsewhere", F.last(other_venue, ignorenulls=True).over(so_far))
    earlier = F.struct(F.col("_before.venue"), F.col("_before.price"), F.lag("_elsewhere").over(w).alias("elsewhere"))
    rows = rows.withColumn("_earlier", F.when(F.col(f"_before.{time}") < F.col(time), earlier))
    rows = rows.withColumn("_earlier", F.last("_earlier", ignorenulls=True).over(so_far))
    price = F.when(F.col("_earlier.venue") != F.col("venue"), F.col("_earlier.price")).otherwise(F.col("_earlier.elsewhere"))
    return rows.withColumn(output, price).drop("_before", "_elsewhere", "_earlier")


def venue_comparison(feed: DataFrame, target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per symbol and venue: trades, those with a reference, and their mean premium and gap.

    Trades without a venue or a price above zero do not count, nor do resent copies.
    Large feeds are cut into time buckets, so that a busy symbol's day spreads over many
    tasks. Where a bucket holds no earlier trade elsewhere, the last trades of each
    venue in the buckets before it give the reference.
    """
    usable = feed.select("tick_id", "symbol", "event_time", "price", "venue").where(F.col("venue").isNotNull() & (F.col("price") > 0))
    bucket = order_buckets(usable, F.unix_micros("event_time"), target_rows)
    day = ["symbol", "trade_date"]
    trades = dedup_ticks(usable).withColumn("trade_date", utc_date("event_time"))
    if bucket is None:
        compared = with_price_elsewhere(trades, day, "event_time", "reference")
    else:
        trades = trades.withColumn("bucket", bucket)
        last = F.max(F.struct(*TRADE_ORDER, "price")).alias("last")
        # Resent copies change no maximum, so the last trades come from the feed as it is.
        edges = (
            usable.withColumns({"trade_date": utc_date("event_time"), "bucket": bucket})
            .groupBy(*day, "bucket", "venue").agg(last).select(*day, "bucket", "venue", "last.*")
        )
        carried = with_price_elsewhere(edges, day, "bucket", "carried").select(*day, "bucket", "venue", "carried")
        compared = (
            with_price_elsewhere(trades, [*day, "bucket"], "event_time", "reference")
            .join(carried, [*day, "bucket", "venue"], "left")
            .withColumn("reference", F.coalesce("reference", "carried"))
        )
    premium = F.col("price") / F.col("reference") - 1
    return compared.groupBy("symbol", "venue").agg(
        F.count("*").alias("trades"),
        F.count("reference").alias("compared_trades"),
        F.avg(premium).alias("mean_premium"),
        F.avg(F.abs(premium)).alias("mean_gap"),
    )


def venue_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Which venues trade dearer, cheaper or further off than the others."""
    return venue_comparison(load_ticks(spark, root))
