"""Data-quality checks, validation reports and the release gate.

A check counts violating rows. Checks that are plain aggregates run together
in one aggregation (partial, then final); a repeated-key check needs its own
grouping by the key. The report is a small DataFrame with one row per check:
``position, check, violations, passed, message``. Every check runs; nothing
short-circuits. The gate releases a result only when every blocking check
passed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ["position", "check", "violations", "passed", "message"]

# Report texts, word for word as the written reports carry them (readers of the
# report files match on these lines).
MISSING_MESSAGE = "Error: Missing values detected."
NEGATIVE_MESSAGE = "Error: Negative values found in {col} column."
DUPLICATE_DATE_MESSAGE = "Error: Duplicate dates detected in Index Name and Date combination."
OUTLIER_MESSAGE = "Warning: High outliers detected in GDP per capita."
MARKET_PASS_MESSAGE = "Validation passed."
COUNTRY_PASS_MESSAGE = "Validation passed. No errors found."


@dataclass
class Check:
    """One named check.

    Either ``violating`` (a per-row boolean, counted with ``count_if``) or
    ``duplicate_keys`` (rows repeating an earlier row's key, nulls equal) is set.
    """

    name: str
    message: str | None
    violating: Column | None = None
    duplicate_keys: list[str] = field(default_factory=list)
    blocking: bool = True


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def missing_check(columns: list[str], message: str | None = MISSING_MESSAGE) -> Check:
    """Rows with a null in any of ``columns``."""
    return Check("missing", message, violating=any_null(columns))


def negative_check(column: str, label: str | None = None, name: str | None = None,
                   message: str | None = None) -> Check:
    """Rows where ``column`` is below zero (zero and null pass)."""
    label = label or column
    msg = message if message is not None else NEGATIVE_MESSAGE.format(col=label)
    return Check(name or f"negative_{column}", msg, violating=F.col(column) < 0)


def duplicate_key_check(keys: list[str], message: str | None = DUPLICATE_DATE_MESSAGE) -> Check:
    """Rows whose key already occurred on another row (nulls equal nulls)."""
    return Check("duplicate_key", message, duplicate_keys=list(keys))


def upper_outlier_check(column: str, cap: float | None, message: str = OUTLIER_MESSAGE) -> Check:
    """Rows whose ``column`` lies strictly above ``cap`` (a precomputed quantile)."""
    if cap is None:
        return Check("upper_outliers", message, violating=F.lit(False))
    return Check("upper_outliers", message, violating=F.col(column) > F.lit(cap))


def validation_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Run every check over ``df`` and return the report rows (one per check).

    With a repeated-key check, rows are first added up per key, so that one pass over
    ``df`` serves all checks; a further key needs a pass of its own.
    """
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], "position int, check string, violations bigint, "
                                         "passed boolean, message string")
    numbered = list(enumerate(checks, start=1))
    counts = {f"v{i}": F.count_if(c.violating) for i, c in numbered if c.violating is not None}
    keyed = [(i, c) for i, c in numbered if c.duplicate_keys]
    parts = []
    for i, c in keyed or [(None, None)]:
        here = counts if not parts else {}
        if c is None:
            found = df.agg(*(v.alias(k) for k, v in here.items()))
        else:
            per_key = df.groupBy(*c.duplicate_keys).agg(F.count(F.lit(1)).alias("_n"), *(v.alias(k) for k, v in here.items()))
            repeats = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(f"v{i}")
            found = per_key.agg(repeats, *(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in here))
        rows = F.array(*[
            F.struct(F.lit(n).alias("position"), F.lit(k.name).alias("check"), F.col(f"v{n}").cast("long").alias("violations"))
            for n, k in numbered if f"v{n}" in found.columns
        ])
        parts.append(found.select(F.inline(rows)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    messages = F.create_map(*[
        x for i, c in enumerate(checks, start=1) for x in (F.lit(i), F.lit(c.message))
    ])
    return report.select(
        F.col("position").cast("int").alias("position"),
        "check",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        F.when(F.col("violations") != 0, messages[F.col("position")]).alias("message"),
    )


@dataclass
class Verdict:
    """The collected outcome of a report: did every blocking check pass?"""

    passed: bool
    lines: list[str]
    rows: list


def decide(report: DataFrame, checks: list[Check], pass_message: str) -> Verdict:
    """Collect the (small) report and turn it into the gate's verdict and text lines."""
    rows = sorted(report.collect(), key=lambda r: r["position"])
    blocking = {i for i, c in enumerate(checks, start=1) if c.blocking}
    failed = [r for r in rows if not r["passed"]]
    passed = not any(r["position"] in blocking for r in failed)
    lines = [r["message"] or r["check"] for r in failed] if failed else [pass_message]
    return Verdict(passed=passed, lines=lines, rows=rows)


def report_lines(report: DataFrame, pass_message: str) -> DataFrame:
    """Report text as rows ``line_no, text``: failed messages in order, or the pass line."""
    failed = report.where(~F.col("passed") & F.col("message").isNotNull())
    numbered = failed.select(
        F.row_number().over(_by_position()).cast("int").alias("line_no"),
        F.col("message").alias("text"),
    )
    spark = report.sparkSession
    passed_line = spark.createDataFrame([(1, pass_message)], "line_no int, text string")
    # The pass line appears only when no line failed.
    fallback = passed_line.join(failed.select(F.lit(1).alias("line_no")).distinct(), "line_no", "left_anti")
    return numbered.unionByName(fallback)


def _by_position():
    # A report holds one row per check (a handful), so one ordered partition is fine.
    return Window.orderBy("position")


def gate(result: DataFrame, report: DataFrame, checks: list[Check]) -> DataFrame:
    """``result`` when every blocking check of ``report`` passed, else no rows.

    Only the report (one row per check) is collected; the result stays lazy
    and is filtered on the verdict as a literal, so a blocked result costs
    no scan at all.
    """
    verdict = decide(report, checks, "")
    return result.where(F.lit(verdict.passed))
