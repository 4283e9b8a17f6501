"""Column profiles: missing-value counts, sign counts and repeated-row groups.

Each profile is one aggregation over the table (partial aggregation on every
task, a tiny final merge) unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_structs(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, null_count, row_count``."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    return _unpivot_structs(agg, [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
            F.col("_rows").cast("long").alias("row_count"),
        )
        for i, c in enumerate(cols)
    ])


def sign_profile(df: DataFrame, columns: list[str], order_col: str | None = None) -> DataFrame:
    """One row per column: ``column_name, negative_count, zero_count`` and,
    with ``order_col``, ``first_seq`` = smallest ``order_col`` of a negative row."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c) < 0).alias(f"_neg{i}"),
            F.count_if(F.col(c) == 0).alias(f"_zero{i}"),
        ]
        if order_col:
            aggs.append(F.min(F.when(F.col(c) < 0, F.col(order_col))).alias(f"_first{i}"))
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        fields = [
            F.lit(c).alias("column_name"),
            F.col(f"_neg{i}").cast("long").alias("negative_count"),
            F.col(f"_zero{i}").cast("long").alias("zero_count"),
        ]
        if order_col:
            fields.append(F.col(f"_first{i}").cast("long").alias("first_seq"))
        structs.append(F.struct(*fields))
    return _unpivot_structs(agg, structs)


def repeated_rows(df: DataFrame, ignore: list[str], order_col: str) -> DataFrame:
    """Groups of rows equal in every column except ``ignore`` (nulls equal nulls).

    Returns the group's columns plus ``copies``, ``first_seq`` and ``last_seq``
    (smallest and largest ``order_col``), for groups of two or more.
    """
    cols = [c for c in df.columns if c not in ignore]
    return (
        df.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(order_col).alias("first_seq"),
            F.max(order_col).alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )
