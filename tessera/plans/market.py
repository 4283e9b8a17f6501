"""Market price jobs over the daily index export (``index_bars``).

The export is a long table: one line per index and session, in file order
(``seq``). Dates are text and are never parsed; order always comes from
``seq``. The daily job:

1. cleans the export by filling every gap from the nearest earlier line, in
   file order and across series (keys included), as the original job did;
2. computes daily and weekly returns, 7/30-line volatility and 7/30-line
   moving averages per index;
3. validates the cleaned prices (missing cells, negative prices, repeated
   index-date pairs) and writes a report;
4. releases the joined indicator table only when every check passed.

Each public function taking ``(spark, root)`` reads the tables below ``root``
and returns a DataFrame; ``run_market_job`` performs the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.fill import fill_both_ways, fill_gaps
from tessera.operators.profile import missing_profile, sign_profile
from tessera.operators.quality import (
    MARKET_PASS_MESSAGE,
    duplicate_key_check,
    gate,
    missing_check,
    negative_check,
    report_lines,
    validation_report,
)
from tessera.operators.timeseries import MARKET_MEASURES, with_market_measures
from tessera.session import materialize, read_table, shared_work_dir
from tessera.sources.csv import read_csv, read_lines, write_csv, write_lines

KEYS = ["index_name", "trade_date"]
ORDER = "seq"
PRICE_COLUMNS = ["open_px", "high_px", "low_px", "close_px"]
# Labels the report uses for the price columns, in check order.
PRICE_LABELS = {"open_px": "Open", "high_px": "High", "low_px": "Low", "close_px": "Close"}


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    """The raw price export table."""
    return read_table(spark, root, "index_bars")


# --- cleaning -----------------------------------------------------------------

def clean_prices(bars: DataFrame, per_series: bool = False) -> DataFrame:
    """Forward-fill every column but ``seq`` in file order.

    Table-wide by default (a gap may take another series' value; keys are
    filled too). With ``per_series`` the fill stays within each index and
    lines without an index name are left as they are.
    """
    if per_series:
        return fill_gaps(bars, ORDER, partition_by=["index_name"])
    return fill_gaps(bars, ORDER)


def forward_fill_table_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every column filled from the nearest earlier line that has a value."""
    return clean_prices(load_bars(spark, root))


def forward_fill_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Every column filled from the nearest earlier line of the same index."""
    return clean_prices(load_bars(spark, root), per_series=True)


def backward_fill_leading(spark: SparkSession, root: str) -> DataFrame:
    """Forward fill, then backward fill: only columns without any value keep gaps."""
    return fill_both_ways(load_bars(spark, root), ORDER)


# --- indicators -----------------------------------------------------------------

def indicators(prices: DataFrame, measures: list[str] | None = None,
               plan_from: DataFrame | None = None) -> DataFrame:
    """Per-line measures keyed by ``seq, index_name, trade_date``.

    ``plan_from`` (e.g. the export before cleaning) is where hot indexes are
    looked up, so the cleaning is not computed once more just for planning.
    """
    measures = measures or MARKET_MEASURES
    out = with_market_measures(
        prices.select(ORDER, *KEYS, "close_px"),
        key="index_name",
        order_by=[ORDER],
        order_value=F.col(ORDER),
        close="close_px",
        measures=measures,
        plan_from=plan_from.select(ORDER, "index_name") if plan_from is not None else None,
    )
    return out.select(ORDER, *KEYS, *[F.col(m) for m in measures])


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    """One-line percentage change of the close per index, on the raw export."""
    return indicators(load_bars(spark, root), ["daily_return"])


def weekly_return(spark: SparkSession, root: str) -> DataFrame:
    """Five-line percentage change of the close per index, on the raw export."""
    return indicators(load_bars(spark, root), ["weekly_return"])


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-line sample standard deviation of daily returns, raw export."""
    return indicators(load_bars(spark, root), ["7_day_volatility", "30_day_volatility"])


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-line mean of the close per index, raw export."""
    return indicators(load_bars(spark, root), ["7_day_moving_avg", "30_day_moving_avg"])


def market_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily job's indicator rows: table-wide fill, then the six measures."""
    bars = load_bars(spark, root)
    return indicators(clean_prices(bars), plan_from=bars)


def market_indicators_series_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """As the daily job, but the gap fill stays within each index."""
    bars = load_bars(spark, root)
    return indicators(clean_prices(bars, per_series=True), plan_from=bars)


def indicator_tables(measured: DataFrame, extra: list[str] | None = None) -> dict[str, DataFrame]:
    """The four stored indicator tables of the daily job, keyed by index and date."""
    extra = extra or []
    return {
        "daily": measured.select(*KEYS, "daily_return", *extra),
        "weekly": measured.select(*KEYS, "weekly_return", *extra),
        "volatility": measured.select(*KEYS, "7_day_volatility", "30_day_volatility", *extra),
        "averages": measured.select(*KEYS, "7_day_moving_avg", "30_day_moving_avg", *extra),
    }


def with_join_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add plain equality columns that match like null-safe keys.

    Each key becomes a (value or empty text, is-null flag) pair, so equal pairs
    mean "equal values, or both null". Partitioning a table by these columns
    once lets every later join on them reuse that partitioning.
    """
    cols = {}
    for k in keys:
        cols[f"_jv_{k}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols[f"_jn_{k}"] = F.col(k).isNull()
    return df.withColumns(cols)


def _join_cols(keys: list[str]) -> list[str]:
    return [c for k in keys for c in (f"_jv_{k}", f"_jn_{k}")]


def join_on_keys(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join tables in order on ``keys``, where a null key matches a null key.

    Tables prepared with ``with_join_keys`` (and partitioned by those columns)
    join without further shuffles; others get the columns added here.
    """
    jc = _join_cols(keys)
    prepared = [t if set(jc) <= set(t.columns) else with_join_keys(t, keys) for t in tables]
    out = prepared[0]
    for t in prepared[1:]:
        out = out.join(t.drop(*keys), jc, "left")
    return out.drop(*jc)


def join_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Left-join the daily job's four indicator tables on index and date.

    The four tables come from the same indicator rows, which are materialized
    once, so the cleaning and the windows are not recomputed for every side
    of the three joins; each join then shuffles only the narrow key and
    measure columns of its sides.
    """
    measured = materialize(with_join_keys(market_indicators_job(spark, root), KEYS))
    t = indicator_tables(measured, extra=_join_cols(KEYS))
    return join_on_keys([t["daily"], t["weekly"], t["volatility"], t["averages"]], KEYS)


# --- validation -----------------------------------------------------------------

def market_checks(columns: list[str]) -> list:
    """Checks of the cleaned prices, in report order."""
    return [
        missing_check([c for c in columns if c != ORDER]),
        *[negative_check(c, PRICE_LABELS[c]) for c in PRICE_COLUMNS],
        duplicate_key_check(KEYS),
    ]


def market_report(cleaned: DataFrame) -> DataFrame:
    return validation_report(cleaned, market_checks(cleaned.columns))


def market_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the daily job's checks over the table-wide filled prices."""
    return market_report(clean_prices(load_bars(spark, root)))


# --- profiles of the raw export ---------------------------------------------------

def bars_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the raw export."""
    return missing_profile(load_bars(spark, root))


def negative_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a negative value per price column, and the first such line."""
    return sign_profile(load_bars(spark, root), PRICE_COLUMNS, order_col=ORDER).select(
        "column_name", "negative_count", "first_seq"
    )


def duplicate_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Index-date pairs found on more than one line (nulls equal nulls)."""
    return (
        load_bars(spark, root)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min(ORDER).alias("first_seq"),
            F.max(ORDER).alias("last_seq"),
            F.count_distinct("close_px").alias("distinct_closes"),
        )
        .where(F.col("line_count") >= 2)
    )


def latest_session_rows(bars: DataFrame) -> DataFrame:
    """Keep the last line (largest ``seq``) of each index-date pair.

    One aggregation with ``max_by`` on a struct of the line: partial
    aggregation keeps one candidate per pair per task before the shuffle.
    """
    cols = [c for c in bars.columns if c not in KEYS]
    return (
        bars.groupBy(*KEYS)
        .agg(F.max_by(F.struct(*cols), F.col(ORDER)).alias("_last"))
        .select(*[F.col(f"_last.{c}").alias(c) if c not in KEYS else F.col(c) for c in bars.columns])
    )


def market_latest_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late corrections merged: the last line wins for each index and date."""
    return latest_session_rows(load_bars(spark, root))


def market_validation_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Per-index counts of lines with gaps, negative prices and repeated dates."""
    bars = load_bars(spark, root)
    cols = [c for c in bars.columns]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    any_neg = F.lit(False)
    for c in PRICE_COLUMNS:
        any_neg = any_neg | (F.col(c) < 0)
    # Repeats per (index, date) first, then roll up to the index: two
    # aggregations, both with partial aggregation before their shuffle.
    per_date = bars.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(any_null).alias("_nulls"),
        F.count_if(any_neg).alias("_neg"),
    )
    return per_date.groupBy("index_name").agg(
        F.sum("_n").cast("long").alias("line_count"),
        F.sum("_nulls").cast("long").alias("lines_with_null"),
        F.sum("_neg").cast("long").alias("negative_lines"),
        F.sum(F.col("_n") - 1).cast("long").alias("duplicate_lines"),
    )


def index_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per index: lines, distinct dates, first and last date, lines without a date."""
    return (
        load_bars(spark, root)
        .where(F.col("index_name").isNotNull())
        .groupBy("index_name")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("trade_date").alias("distinct_dates"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count_if(F.col("trade_date").isNull()).alias("null_dates"),
        )
    )


# --- files ------------------------------------------------------------------------

# Column types of the price export when it arrives as CSV (other columns stay text).
PRICE_CSV_TYPES = {
    "open_px": "double", "high_px": "double", "low_px": "double", "close_px": "double",
    "volume": "double", "turnover": "double", "pe_ratio": "double", "pb_ratio": "double",
    "div_yield": "double",
}


# Headings of the exchange's own export file and the columns they fill.
EXPORT_HEADINGS = {
    "Index Name": "index_name", "Date": "trade_date", "Open": "open_px", "High": "high_px", "Low": "low_px",
    "Close": "close_px", "Volume": "volume", "Turnover": "turnover", "P/E": "pe_ratio", "P/B": "pb_ratio",
    "Div Yield": "div_yield",
}


def read_price_csv(spark: SparkSession, path: str, headings: dict[str, str] = EXPORT_HEADINGS) -> DataFrame:
    """Read the price export from CSV files: typed columns, NA tokens as null,
    and ``line_order`` giving file order (file name, then line). ``headings``
    maps headings of the file to column names; others keep their name."""
    types = PRICE_CSV_TYPES | {h: PRICE_CSV_TYPES[c] for h, c in headings.items() if c in PRICE_CSV_TYPES}
    return read_csv(spark, path, types, multi_line=True).withColumnsRenamed(headings)


def csv_table_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned prices as CSV (replacing the folder) and read them back typed."""
    cleaned = clean_prices(load_bars(spark, root))
    path = out_dir or shared_work_dir(spark, "cleaned-prices")
    write_csv(cleaned, path, [ORDER])
    types = {f.name: f.dataType.simpleString() for f in cleaned.schema.fields}
    return read_csv(spark, path, types, na_values=[""], order_col=None).select(*cleaned.columns)


def validation_report_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the market report as one text file and read its lines back."""
    lines = [r["text"] for r in report_lines(market_validation_report(spark, root),
                                             MARKET_PASS_MESSAGE).orderBy("line_no").collect()]
    path = out_dir or shared_work_dir(spark, "market-report")
    write_lines(spark, lines, path)
    return read_lines(spark, path)


# --- further reports -----------------------------------------------------------------

def series_fill_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the per-index filled prices (the report the series-fill job writes)."""
    return market_report(clean_prices(load_bars(spark, root), per_series=True))


def index_return_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per index, the daily job's finite daily returns: count, mean, sample
    standard deviation, smallest and largest."""
    measured = market_indicators_job(spark, root).where(F.col("index_name").isNotNull())
    r = F.when(F.abs(F.col("daily_return")) != F.lit(float("inf")), F.col("daily_return"))
    return measured.groupBy("index_name").agg(
        F.count(r).alias("return_count"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("return_stddev"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def market_indicators_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Indicators on the corrected export in session order.

    Late corrections are merged first (the last line of each index and date
    wins), lines without an index or date are left out, each series is put in
    trade-date order (ISO text sorts as dates), gaps are filled within the
    series, then the six measures are computed. Unlike the daily job this does
    not depend on how the export file happens to be ordered.
    """
    latest = latest_session_rows(
        load_bars(spark, root).where(F.col("index_name").isNotNull() & F.col("trade_date").isNotNull())
    )
    day_number = F.regexp_replace("trade_date", "-", "").try_cast("long")
    filled = fill_gaps(latest, ["trade_date", ORDER], ["close_px"], partition_by=["index_name"],
                       bucket=F.floor(day_number / 10000).cast("long"))
    out = with_market_measures(
        filled.select(ORDER, *KEYS, "close_px"),
        key="index_name",
        order_by=["trade_date", ORDER],
        order_value=day_number,
        close="close_px",
    )
    return out.select(ORDER, *KEYS, *MARKET_MEASURES)


def market_released_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The daily job's final output as a DataFrame: the joined indicators when
    the cleaned prices pass every check, otherwise no rows (same columns)."""
    bars = load_bars(spark, root)
    cleaned = clean_prices(bars)
    # Where the checks pass, every key is present and unique, and joining the tables gives these rows.
    released = indicators(cleaned, plan_from=bars).select(*KEYS, *MARKET_MEASURES)
    checks = market_checks(cleaned.columns)
    return gate(released, validation_report(cleaned, checks), checks)
