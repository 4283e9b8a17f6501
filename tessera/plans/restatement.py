"""Published indicators restated after late corrections of the price export.

The first valid close of an index and date is what was published; the last one is
what holds now. Indicators are computed from both, and each that rests on a changed
close is listed with its old and new value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tessera.operators.timeseries import MARKET_MEASURES, add_market_measures
from tessera.operators.windows import DEFAULT_SEGMENT_ROWS, keyed_window
from tessera.plans.jobs import run_market_restatement
from tessera.plans.market import KEYS, ORDER, load_bars
from tessera.session import shared_work_dir

#: How many closes each measure reaches back from its own.
REACH = {
    "daily_return": 1,
    "weekly_return": 5,
    "7_day_volatility": 7,
    "30_day_volatility": 30,
    "7_day_moving_avg": 6,
    "30_day_moving_avg": 29,
}


def both_versions(bars: DataFrame, target_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Per session: every measure from the latest closes, from the first ones, and whether it rests on a change.

    The columns are the measure's name, and ``old_`` and ``changed_`` before it. Lines
    without a name, a date or a close above zero do not count.
    """
    sessions = (
        bars.where(F.col("index_name").isNotNull() & F.col("trade_date").isNotNull() & (F.col("close_px") > 0))
        .groupBy(*KEYS)
        .agg(F.min_by("close_px", ORDER).alias("first_px"), F.max_by("close_px", ORDER).alias("close_px"))
        .withColumn("corrected", F.col("first_px") != F.col("close_px"))
    )

    def compute(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = add_market_measures(d, w, F.lit(True), "close_px", {m: m for m in MARKET_MEASURES})
        d = add_market_measures(d, w, F.lit(True), "first_px", {m: f"old_{m}" for m in MARKET_MEASURES})
        changed = {m: F.max("corrected").over(w.rowsBetween(-back, 0)) for m, back in REACH.items()}
        # A weekly return compares two closes; those between them do not enter it.
        changed["weekly_return"] = F.col("corrected") | F.lag("corrected", REACH["weekly_return"]).over(w)
        return d.withColumns({f"changed_{m}": c for m, c in changed.items()})

    day = F.regexp_replace("trade_date", "-", "").try_cast("long")
    return keyed_window(sessions, ["index_name"], ["trade_date"], day, max(REACH.values()), compute, target_rows, plan_from=bars)


def restated_values(versions: DataFrame) -> DataFrame:
    """One row per session and measure whose value rests on a corrected close."""
    values = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"old_{m}").alias("old_value"),
            F.col(m).alias("new_value"),
            F.col(f"changed_{m}").alias("changed"),
        )
        for m in MARKET_MEASURES
    ]
    return (
        versions.select(*KEYS, F.explode(F.array(*values)).alias("v"))
        .where(F.col("v.changed") & F.col("v.new_value").isNotNull())
        .select(*KEYS, "v.measure", "v.old_value", "v.new_value")
    )


def market_restatement_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the indicators that hold now and return every value to restate.

    Without ``out_dir`` the indicators go to a new folder below ``spark.checkpoint.dir``.
    """
    versions, _ = run_market_restatement(both_versions(load_bars(spark, root)), out_dir or shared_work_dir(spark, "restatement"))
    return restated_values(versions)
