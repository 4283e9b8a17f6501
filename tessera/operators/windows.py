"""Per-key ordered windows that stay parallel when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task. That is fine
for keys of bounded size but not when one symbol holds a third of a feed. For
frames that look back at most ``halo`` rows (lags, trailing rolling frames),
a hot key can be cut into ordered chunks as long as each chunk also sees the
``halo`` rows just before it:

1. one aggregation finds the keys with more than ``target_rows`` rows and their
   approximate percentiles of their order value (at most one key per
   ``target_rows`` rows of the table, so the plan is small and is broadcast);
2. rows of those keys get a chunk number from these percentiles, so chunks have
   about equal row counts however unevenly the order values lie; all other
   rows stay in chunk 0. Rows without a key belong to no series and are spread
   by their order columns;
3. the last ``halo`` rows of each chunk ("tails") are ranked per key, and each
   tail row is copied, flagged as halo, into every later chunk whose start lies
   at most ``halo`` rows after it;
4. the caller's window expressions run over ``partitionBy(key, chunk)`` and
   the halo copies are dropped again.

The results equal a single window per key, row for row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


DEFAULT_SEGMENT_ROWS = 5_000_000
# Order values between two of these percentiles are taken to lie evenly.
_STEPS = 64
_C = "_seg_chunk"
_H = "_seg_halo"


def keyed_window(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    order_value: Column,
    halo: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    target_rows: int = DEFAULT_SEGMENT_ROWS,
    plan_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compute(df, window)`` with ``window`` ordered by ``order_by`` per key.

    ``compute`` may only use frames and lags reaching at most ``halo`` rows
    back. ``order_value`` is a numeric expression that never decreases along
    ``order_by`` (the chunk boundaries are cut on it). Rows are returned with
    the columns ``compute`` adds; row count and order-independent content are
    exactly those of one window per key.

    ``plan_from`` is an optional cheaper DataFrame with the same keys and order
    value (for example the input before a gap fill) from which the hot keys
    are found. The split only decides how work is distributed: any choice of
    chunks gives the same result.
    """
    ordering = [F.col(c) for c in order_by]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()

    # The rows of a null key have no neighbours: each stands alone.
    spread = F.when(~has_key, F.xxhash64(*order_by))

    stats_source = (plan_from if plan_from is not None else df).where(has_key)
    heavy = (
        stats_source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows).collect()
    )
    if not heavy:
        out = compute(df.withColumn(_C, spread), Window.partitionBy(*keys, _C).orderBy(*ordering))
        return out.drop(_C)

    spark = df.sparkSession
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    sizes = spark.createDataFrame(
        [[r[k] for k in keys] + [math.ceil(r["_n"] / target_rows / _STEPS)] for r in heavy], key_schema + ", _per_step long"
    )
    value = order_value.cast("double")
    plan = (
        stats_source.withColumn("_value", value)
        .join(F.broadcast(sizes), keys)
        .groupBy(*keys, "_per_step")
        .agg(F.percentile_approx("_value", [i / _STEPS for i in range(_STEPS + 1)], 10_000).alias("_cuts"))
    )
    plan = spark.createDataFrame(plan.collect(), plan.schema)
    # The step a value falls into, then its share of the way to the next one.
    step = F.greatest(F.size(F.filter("_cuts", lambda c: c <= F.col("_value"))) - 1, F.lit(0))
    start, end = F.get("_cuts", F.col("_step")), F.coalesce(F.get("_cuts", F.col("_step") + 1), F.col("_value") + 1)
    part = F.floor((F.col("_value") - start) / F.greatest(end - start, F.lit(1e-9)) * F.col("_per_step"))
    chunk = F.col("_step") * F.col("_per_step") + F.least(F.greatest(part, F.lit(0)), F.col("_per_step") - 1)
    chunked = (
        df.join(F.broadcast(plan), keys, "left")
        .withColumn("_heavy", F.col("_cuts").isNotNull())
        .withColumn("_value", value)
        .withColumn("_step", step)
        .withColumn(_C, F.when(F.col("_heavy"), chunk).otherwise(F.coalesce(spread, F.lit(0))).cast("long"))
        .drop("_cuts", "_value", "_step", "_per_step")
    )

    # Tails: the last `halo` rows of every chunk of a heavy key.
    w_chunk_desc = Window.partitionBy(*keys, _C).orderBy(*[c.desc() for c in ordering])
    tails = (
        chunked.where(F.col("_heavy"))
        .withColumn("_rn", F.row_number().over(w_chunk_desc))
        .where(F.col("_rn") <= halo)
        .withColumn("_tail_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, _C)))
    )
    w_tails = Window.partitionBy(*keys).orderBy(F.col(_C), *ordering)
    halo_rows = (
        tails.withColumn(
            "_targets",
            F.collect_list(F.when(F.col("_rn") == F.col("_tail_n"), F.col(_C)))
            .over(w_tails.rowsBetween(1, halo)),
        )
        .withColumn(_C, F.explode("_targets"))
        .drop("_targets", "_rn", "_tail_n")
        .withColumn(_H, F.lit(True))
    )
    combined = chunked.withColumn(_H, F.lit(False)).unionByName(halo_rows)
    out = compute(combined, Window.partitionBy(*keys, _C).orderBy(*ordering))
    return out.where(~F.col(_H)).drop(_C, _H, "_heavy")
