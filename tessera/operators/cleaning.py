"""Row and column repair: required columns, dropping incomplete rows, median
imputation and upper capping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_medians, exact_quantile_value


class MissingColumnsError(KeyError):
    """Raised before any work when required columns are absent."""


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail, listing the available columns, unless every name exists exactly.

    Only the schema is inspected; no Spark job runs.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Missing required columns {missing}. Available columns: {df.columns}"
        )
    return df


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every column in ``columns`` is non-null."""
    return df.na.drop(how="any", subset=columns)


def impute_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each column with the given value (``None`` leaves it)."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
        if values.get(c) is not None else F.col(c)
        for c in df.columns
    ])


def impute_median(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill each column's nulls with its exact median; return the values used.

    A column without any value stays null. The medians of all columns come
    from one distributed exact-quantile computation.
    """
    medians = exact_medians(df, columns)
    return impute_with(df, medians), medians


def cap_upper(df: DataFrame, column: str, cap: float | None) -> DataFrame:
    """Replace values strictly above ``cap`` with ``cap``; nulls stay null.

    Written with ``when`` rather than ``least`` so that a null never becomes
    the cap.
    """
    if cap is None:
        return df
    c = F.col(column)
    return df.withColumn(column, F.when(c > F.lit(cap), F.lit(cap)).otherwise(c))


def cap_at_quantile(df: DataFrame, column: str, q: float = 0.99) -> tuple[DataFrame, float | None]:
    """Cap ``column`` at its exact ``q`` quantile; return the capped frame and the cap."""
    _, cap = exact_quantile_value(df, column, q)
    return cap_upper(df, column, cap), cap
