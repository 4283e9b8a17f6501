"""Faulty lines of the price export taken out, and indicators of the sound ones released.

Every line gets exactly one status, the first that applies:

* ``missing_key``: it has no index name or no date;
* ``negative_price``: one of its four prices is below zero;
* ``superseded``: a later line without either fault has the same index and date;
* ``incomplete``: a price is missing, and so is every earlier one of that index;
* ``released``: all others. Their missing prices take the index's nearest earlier one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quality import any_null
from tessera.operators.timeseries import MARKET_MEASURES, with_market_measures
from tessera.plans.jobs import run_market_quarantine
from tessera.plans.market import KEYS, ORDER, PRICE_COLUMNS, load_bars
from tessera.session import shared_work_dir


def filled(column: str) -> str:
    """The column in which ``judged_lines`` keeps a price with its gaps filled."""
    return f"filled_{column}"


def judged_lines(bars: DataFrame) -> DataFrame:
    """``bars`` with ``status``, the filled prices, and the six measures of released lines.

    Released lines run by date within their index. Lines that are out are spread by
    their number in every window, so a flood of faults cannot gather in one task.
    """

    def series(*keys: str):
        return Window.partitionBy(*keys, F.when(F.col("status").isNotNull(), F.col(ORDER)))

    fault = F.when(any_null(KEYS), "missing_key").when(reduce(or_, (F.col(c) < 0 for c in PRICE_COLUMNS)), "negative_price")
    lines = bars.withColumn("status", fault)
    newest = F.max(ORDER).over(series(*KEYS))
    lines = lines.withColumn("_newest", newest).withColumn(
        "status", F.coalesce("status", F.when(F.col(ORDER) < F.col("_newest"), "superseded"))
    )
    so_far = series("index_name").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumns({filled(c): F.last(c, ignorenulls=True).over(so_far) for c in PRICE_COLUMNS})
    status = F.coalesce("status", F.when(any_null([filled(c) for c in PRICE_COLUMNS]), "incomplete"), F.lit("released"))
    lines = lines.withColumn("status", status).withColumn("_series", F.when(F.col("status") == "released", F.col("index_name")))
    day = F.regexp_replace("trade_date", "-", "").try_cast("long")
    measured = with_market_measures(lines, "_series", ["trade_date", ORDER], day, filled("close_px"), plan_from=bars.withColumn("_series", F.col("index_name")))
    return measured.drop("_newest", "_series")


def market_quarantine_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the job and return every line's status and measures.

    Without ``out_dir`` the outputs go to a new folder below ``spark.checkpoint.dir``.
    """
    judged, _ = run_market_quarantine(spark, judged_lines(load_bars(spark, root)), out_dir or shared_work_dir(spark, "quarantine"))
    return judged.select(ORDER, *KEYS, "status", *MARKET_MEASURES)
