"""Derived columns: guarded ratios and shares of a group total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arith import nan_to_null, safe_divide
from tessera.session import SMALL_SIDE_ROWS, collect_bounded


def add_ratio(df: DataFrame, num: str, den: str, name: str, on_zero: str = "inf") -> DataFrame:
    """``name = num / den`` with the zero rule (x/0 = +/-inf, 0/0 = null)."""
    return df.withColumn(name, safe_divide(num, den, on_zero))


def group_totals(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Sum of non-null ``value`` per group, as a small side for a join.

    When the groups number at most ``SMALL_SIDE_ROWS`` (a handful of regions,
    typically) the totals are collected and broadcast, so the large side is
    never shuffled; otherwise the totals stay distributed and Spark joins them
    with a shuffle.
    """
    keyed = df
    for k in by:
        keyed = keyed.where(F.col(k).isNotNull())
    totals = keyed.groupBy(*by).agg(nan_to_null(F.sum(value)).alias("_total"))
    rows = collect_bounded(totals, SMALL_SIDE_ROWS)
    if rows is None:
        return totals
    schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in by) + ", _total double"
    return F.broadcast(df.sparkSession.createDataFrame([list(r) for r in rows], schema))


def add_share_of_group(df: DataFrame, value: str, by: list[str], name: str) -> DataFrame:
    """``name = value / sum(value) over rows with the same key``.

    Keys compare exactly as stored. Rows with a null key or null value get
    null; repeated rows count in the total. Uses an aggregate and a join
    rather than a window, so a group holding most rows does not end up in one
    task.
    """
    totals = group_totals(df, value, by)
    out = df.join(totals, by, "left")
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    return out.withColumn(
        name, F.when(keyed, safe_divide(F.col(value), F.col("_total")))
    ).drop("_total").select(*df.columns, name)
