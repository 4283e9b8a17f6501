"""Forward and backward gap filling in a fixed row order.

A fill "in file order across the whole table" is a running window with no
partition key, which Spark runs in a single task. Here the order column is cut
into ordered buckets instead:

1. inside each (key, bucket) a running ``last(ignorenulls)`` window fills the
   gaps it can (buckets are hash-partitioned, so all tasks work);
2. the last value of every column in every bucket is aggregated from the input
   (combined before the shuffle, so only one row per task and bucket moves);
3. a running window over that small bucket table carries values into the
   following buckets;
4. the carried values are joined back on (key, bucket) and fill what is left.

The bucket table has one row per bucket, and buckets hold about
``target_rows`` rows, so the carry step stays small whatever the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import buckets_for, one_row

DEFAULT_BUCKET_ROWS = 2_000_000
# Pass as ``bucket`` to run the fill in one bucket without computing statistics.
ONE_BUCKET = "one bucket"
# Below this many rows per bucket, extra buckets cost more than they save
# (the carry step adds a few small jobs).
MIN_BUCKET_ROWS = 100_000
# Percentiles of the order value that buckets are cut at.
_STEPS = 64
_B = "_fill_bucket"


def order_buckets(
    df: DataFrame, order_value: Column | str, target_rows: int = DEFAULT_BUCKET_ROWS
) -> Column | None:
    """Bucket expression over a numeric order value, ~``target_rows`` rows each.

    Buckets follow approximate percentiles of the values, so they hold about
    equally many rows however unevenly the values lie. The same row always lands
    in the same bucket whichever plan evaluates the expression, and with per-key
    fills no key can put more than a bucket's worth of rows into one (key, bucket)
    task, however hot it is. Returns ``None`` when one bucket holds everything
    (small tables).
    """
    value = F.col(order_value) if isinstance(order_value, str) else order_value
    r = one_row(df.agg(_cuts(value), F.count(F.lit(1))))
    return _buckets_from_stats(df, value, r[0], r[1], target_rows)


def _cuts(value: Column) -> Column:
    return F.percentile_approx(value.cast("double"), [i / _STEPS for i in range(_STEPS + 1)], 10_000)


def _buckets_from_stats(df: DataFrame, value: Column | str, cuts: list[float] | None, n: int, target_rows: int) -> Column | None:
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    if not cuts:
        return None
    # At least one bucket per core once each would still hold MIN_BUCKET_ROWS,
    # so mid-sized tables fill in parallel too.
    cores = df.sparkSession.sparkContext.defaultParallelism
    nb = max(buckets_for(n, target_rows), min(cores, n // MIN_BUCKET_ROWS))
    if nb <= 1:
        return None
    steps = min(nb, _STEPS)
    bounds = [cuts[round(i * _STEPS / steps)] for i in range(steps + 1)]
    step = sum(((value >= bound).cast("long") for bound in bounds[1:-1]), F.lit(0).cast("long"))
    per_step = math.ceil(nb / steps)
    if per_step == 1:
        return step
    # Between two percentiles the values are taken to lie evenly.
    start = F.get(F.array(*map(F.lit, bounds[:-1])), step.cast("int"))
    width = F.get(F.array(*(F.lit(max(b - a, 1e-9)) for a, b in zip(bounds, bounds[1:]))), step.cast("int"))
    part = F.floor((value - start) / width * per_step)
    return step * per_step + F.greatest(F.least(part, F.lit(per_step - 1)), F.lit(0))


def fill_gaps(
    df: DataFrame,
    order_by: list[str] | str,
    columns: list[str] | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
    direction: str = "forward",
    bucket: Column | str | None = None,
    target_rows: int = DEFAULT_BUCKET_ROWS,
    order_value: Column | None = None,
    edges_from: DataFrame | None = None,
    own: bool = True,
) -> DataFrame:
    """Replace each null with the nearest earlier (or later) non-null value.

    ``order_by`` must be unique within ``partition_by``. With no
    ``partition_by`` the fill runs across the whole table, so a gap can take a
    value from another series; with ``partition_by`` values never cross keys
    and rows whose key is null stay unchanged. Leading (or trailing, for
    ``direction="backward"``) gaps stay null. ``columns`` defaults to every
    column not in ``order_by`` or ``partition_by``. ``bucket`` is an optional
    expression, non-decreasing in the order, that splits the work; by default
    it is derived from ``order_value`` (a numeric expression non-decreasing in
    the order; the first order column if not given), and ``ONE_BUCKET``
    skips splitting (for inputs known to be small). ``edges_from`` is an optional
    cheaper DataFrame with the same values per key and place, such as the input before
    repeated rows were removed; bucket limits and carried values come from it. With
    ``own=False`` a row's own value is passed over: every row gets the nearest
    value of another row.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = list(partition_by)
    if columns is None:
        columns = [c for c in df.columns if c not in order_by and c not in keys]
    if not columns:
        return df
    forward = direction == "forward"
    if isinstance(bucket, str):
        if bucket != ONE_BUCKET:
            raise ValueError(f"unknown bucket setting {bucket!r}")
        bucket = None
    elif bucket is None:
        value = order_value if order_value is not None else F.col(order_by[0])
        bucket = order_buckets(edges_from if edges_from is not None else df, value, target_rows)

    ordering = [F.col(c).asc() if forward else F.col(c).desc() for c in order_by]
    filled = {c: f"_fill_{i}" for i, c in enumerate(columns)}
    carried = {c: f"_carry_{i}" for i, c in enumerate(columns)}

    w_local = (
        Window.partitionBy(*keys, _B).orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if own else -1)
    )
    local = df.withColumn(_B, bucket if bucket is not None else F.lit(0).cast("long")).select(
        "*", *[F.last(c, ignorenulls=True).over(w_local).alias(filled[c]) for c in columns]
    )

    if bucket is None:
        value = {c: F.col(filled[c]) for c in columns}
        joined = local
    else:
        pick = F.max_by if forward else F.min_by
        place = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
        edge = (edges_from if edges_from is not None else df).withColumn(_B, bucket).groupBy(*keys, _B).agg(
            *[pick(F.col(c), F.when(F.col(c).isNotNull(), place)).alias(filled[c]) for c in columns]
        )
        w_carry = (
            Window.partitionBy(*keys).orderBy(F.col(_B).asc() if forward else F.col(_B).desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = edge.select(
            *keys, _B,
            *[F.last(filled[c], ignorenulls=True).over(w_carry).alias(carried[c]) for c in columns],
        )
        joined = local.join(carry, [*keys, _B], "left")
        value = {c: F.coalesce(F.col(filled[c]), F.col(carried[c])) for c in columns}

    if keys:
        # Rows without a key belong to no series and keep their values.
        has_key = F.lit(True)
        for k in keys:
            has_key = has_key & F.col(k).isNotNull()
        value = {c: F.when(has_key, v).otherwise(F.col(c)) for c, v in value.items()}
    return joined.select(*[value[c].alias(c) if c in value else F.col(c) for c in df.columns])


def fill_both_ways(
    df: DataFrame,
    order_by: str,
    columns: list[str] | None = None,
    target_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Forward fill table-wide, then backward fill what is left.

    After a forward fill only gaps before a column's first value remain, and
    the backward fill gives each of them that first value. The first value is
    the same before and after the forward fill, so it comes from the same
    single aggregation that sizes the fill buckets (on the unfilled input).
    """
    if columns is None:
        columns = [c for c in df.columns if c != order_by]
    stats = one_row(df.agg(
        _cuts(F.col(order_by)).alias("_cuts"), F.count(F.lit(1)).alias("_n"),
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(f"_first_{i}")
          for i, c in enumerate(columns)],
    ))
    bucket = _buckets_from_stats(df, order_by, stats["_cuts"], stats["_n"], target_rows)
    forward = fill_gaps(df, order_by, columns, bucket=bucket if bucket is not None else ONE_BUCKET)
    firsts = {c: stats[f"_first_{i}"] for i, c in enumerate(columns)}
    return forward.select(*[
        F.coalesce(F.col(c), F.lit(firsts[c]).cast(df.schema[c].dataType)).alias(c)
        if c in firsts and firsts[c] is not None else F.col(c)
        for c in df.columns
    ])
