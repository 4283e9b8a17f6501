"""Runnable jobs: read, clean, compute, validate, write, and gate the final output.

A job writes its ungated outputs (cleaned table, indicator tables, report)
on every run and its final output only when every blocking check passed; on a
failed validation the earlier final output stays in place. A run that raises
is retried once. Intermediate results that feed several outputs are
checkpointed once (to the cluster's ``spark.checkpoint.dir``) so each output
reads them instead of recomputing the whole lineage.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import (
    COUNTRY_PASS_MESSAGE,
    MARKET_PASS_MESSAGE,
    decide,
    validation_report,
)
from tessera.plans import country, market, ticks
from tessera.session import materialize
from tessera.sources.csv import write_csv, write_lines


@dataclass
class JobResult:
    """How a run ended; ``outputs`` names the folder of each result that it published."""

    passed: bool
    report_lines: list[str]
    outputs: dict[str, str] = field(default_factory=dict)
    attempts: int = 1


def with_retry(run: Callable[[], JobResult], retries: int = 1, delay_seconds: float = 0.0) -> JobResult:
    """Run ``run`` and retry it up to ``retries`` times when it raises.

    A missing column (``KeyError``) is raised at once, as no retry can mend it.
    """
    attempt = 0
    while True:
        attempt += 1
        try:
            result = run()
            result.attempts = attempt
            return result
        except Exception as error:
            if attempt > retries or isinstance(error, KeyError):
                raise
            time.sleep(delay_seconds)


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage."""
    return materialize(df)


def run_market_job(
    spark: SparkSession, bars: DataFrame, out_dir: str, per_series_fill: bool = False,
    retries: int = 1, retry_delay_seconds: float = 0.0,
) -> JobResult:
    """The daily market job over an export DataFrame, writing below ``out_dir``.

    Outputs: ``cleaned_prices``, ``daily_returns``, ``weekly_returns``,
    ``volatility``, ``moving_averages`` (CSV folders), ``validation`` (text)
    and, on a pass only, ``final_indicators``.
    """

    def run() -> JobResult:
        cleaned = _checkpoint(market.clean_prices(bars, per_series=per_series_fill))
        outputs = {}

        def put(name: str, df: DataFrame, order_by=None):
            outputs[name] = write_csv(df, f"{out_dir.rstrip('/')}/{name}", order_by)

        put("cleaned_prices", cleaned, ["seq"])
        measured = _checkpoint(market.indicators(cleaned).orderBy("seq"))
        tables = market.indicator_tables(measured)
        put("daily_returns", tables["daily"])
        put("weekly_returns", tables["weekly"])
        put("volatility", tables["volatility"])
        put("moving_averages", tables["averages"])

        checks = market.market_checks(cleaned.columns)
        verdict = decide(validation_report(cleaned, checks), checks, MARKET_PASS_MESSAGE)
        outputs["validation"] = write_lines(spark, verdict.lines, f"{out_dir.rstrip('/')}/validation")
        if verdict.passed:
            # Every key is present and unique now, so joining the four tables would give these rows.
            put("final_indicators", measured.select(*market.KEYS, *market.MARKET_MEASURES))
        return JobResult(verdict.passed, verdict.lines, outputs)

    return with_retry(run, retries, retry_delay_seconds)


def run_market_quarantine(
    spark: SparkSession, judged: DataFrame, out_dir: str, retries: int = 1, retry_delay_seconds: float = 0.0
) -> tuple[DataFrame, JobResult]:
    """Write the outputs of the quarantine job from its judged lines; returns these, stored, and the result.

    Outputs: ``quarantined_lines`` (as they came, with their status), ``released_prices``
    (filled), ``validation`` (text) and, when the released prices pass every check,
    ``released_indicators``.
    """
    stored = []

    def run() -> JobResult:
        lines = _checkpoint(judged)
        stored[:] = [lines]
        added = {"status", *market.MARKET_MEASURES, *(f"filled_{c}" for c in market.PRICE_COLUMNS)}
        base, order = f"{out_dir.rstrip('/')}/", [market.ORDER]
        out = lines.where(F.col("status") != "released").select(*[c for c in lines.columns if c not in added], "status")
        outputs = {"quarantined_lines": write_csv(out, base + "quarantined_lines", order)}
        released = lines.where(F.col("status") == "released")
        prices = released.select(market.ORDER, *market.KEYS, *(F.col(f"filled_{c}").alias(c) for c in market.PRICE_COLUMNS))
        outputs["released_prices"] = write_csv(prices, base + "released_prices", order)
        checks = market.market_checks(prices.columns)
        verdict = decide(validation_report(prices, checks), checks, MARKET_PASS_MESSAGE)
        outputs["validation"] = write_lines(spark, verdict.lines, base + "validation")
        if verdict.passed:
            measures = released.select(market.ORDER, *market.KEYS, *market.MARKET_MEASURES)
            outputs["released_indicators"] = write_csv(measures, base + "released_indicators", order)
        return JobResult(verdict.passed, verdict.lines, outputs)

    result = with_retry(run, retries, retry_delay_seconds)
    return stored[0], result


def run_market_restatement(
    versions: DataFrame, out_dir: str, retries: int = 1, retry_delay_seconds: float = 0.0
) -> tuple[DataFrame, JobResult]:
    """Write the indicators of the latest closes; returns both versions, stored, and the result.

    Output: ``corrected_indicators``, one line per index and date.
    """
    stored = []

    def run() -> JobResult:
        both = _checkpoint(versions)
        stored[:] = [both]
        latest = both.select(*market.KEYS, "close_px", *market.MARKET_MEASURES)
        path = write_csv(latest, f"{out_dir.rstrip('/')}/corrected_indicators", market.KEYS)
        return JobResult(True, [], {"corrected_indicators": path})

    result = with_retry(run, retries, retry_delay_seconds)
    return stored[0], result


def run_country_job(
    spark: SparkSession, areas: DataFrame, out_dir: str, repair: bool = True, retries: int = 1, retry_delay_seconds: float = 0.0,
) -> JobResult:
    """The repairing (default) or strict country job, writing below ``out_dir``.

    Outputs: ``cleaned`` (CSV), ``validation`` (text) and, on a pass only,
    ``summary`` (one-row CSV).
    """

    def run() -> JobResult:
        country.require_columns(areas, country.REQUIRED)
        if repair:
            rows = _checkpoint(country.repaired_rows(areas)[0])
            checks = country.repair_checks(rows)
        else:
            rows = _checkpoint(country.strict_rows(areas))
            checks = country.strict_checks(rows)
        outputs = {}
        outputs["cleaned"] = write_csv(rows, f"{out_dir.rstrip('/')}/cleaned", ["seq"])
        verdict = decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE)
        outputs["validation"] = write_lines(spark, verdict.lines, f"{out_dir.rstrip('/')}/validation")
        if verdict.passed:
            outputs["summary"] = write_csv(country.summary(rows).coalesce(1), f"{out_dir.rstrip('/')}/summary")
        return JobResult(verdict.passed, verdict.lines, outputs)

    return with_retry(run, retries, retry_delay_seconds)


def run_tick_indicators_job(spark: SparkSession, feed: DataFrame, out_dir: str, retries: int = 1,
                            retry_delay_seconds: float = 0.0) -> JobResult:
    """Daily bars and their indicators from a trade feed, with a bar report.

    Outputs: ``daily_bars``, ``indicators`` (CSV) and ``validation`` (text);
    nothing is gated.
    """

    def run() -> JobResult:
        bars = _checkpoint(ticks.daily_bars(ticks.dedup_ticks(feed)))
        outputs = {}
        for name, df in (("daily_bars", bars), ("indicators", ticks.bar_indicators(bars))):
            outputs[name] = write_csv(df, f"{out_dir.rstrip('/')}/{name}", ["symbol", "trade_date"])
        checks = ticks.bar_checks()
        verdict = decide(validation_report(bars, checks), checks, MARKET_PASS_MESSAGE)
        outputs["validation"] = write_lines(spark, verdict.lines, f"{out_dir.rstrip('/')}/validation")
        return JobResult(verdict.passed, verdict.lines, outputs)

    return with_retry(run, retries, retry_delay_seconds)


def run_market_job_from_csv(spark: SparkSession, csv_path: str, out_dir: str,
                            per_series_fill: bool = False) -> JobResult:
    """The daily market job straight from the CSV export (file order kept)."""
    bars = market.read_price_csv(spark, csv_path).withColumnRenamed("line_order", "seq")
    return run_market_job(spark, bars, out_dir, per_series_fill)


def run_country_job_from_csv(spark: SparkSession, csv_path: str, out_dir: str,
                             repair: bool = True) -> JobResult:
    """A country job straight from the statistics CSV file (file order kept).

    Fails before any work unless the three required measures are in the header.
    """
    areas = country.read_area_csv(spark, csv_path).withColumnRenamed("line_order", "seq")
    return run_country_job(spark, areas, out_dir, repair)
