"""Exact and approximate quantiles that stay distributed.

Spark's ``percentile`` is exact but merges a map of every distinct value into
one task per group, which does not survive a table of billions of rows. The
exact quantile here narrows the answer instead:

1. one aggregation per group computes the count ``n`` and a quantile sketch
   (``percentile_approx`` read just below and above ``q``); groups with few
   enough values are simply sorted per group, entirely in Spark, and only the
   large groups take the steps below;
2. the sketch gives a value bracket ``[lo, hi]`` around the wanted ranks; one
   more aggregation counts the values below and inside it exactly, and a
   group whose bracket turns out too narrow falls back to a wider one;
3. while a bracket still holds too many values the sketch is repeated inside
   it only and read on a grid of 1001 probabilities, shrinking the bracket by
   about three orders of magnitude per pass;
4. finally equal values inside the bracket are counted together, a running sum
   over the distinct values finds the two neighbours of position ``q * (n - 1)``,
   and these are interpolated linearly. Heavily tied columns, whose brackets
   cannot narrow, thus come down to a few counted values.

Only the large groups' counts and bracket bounds reach the driver; no group
is ever collected whole. Ranks are checked exactly, so the sketch's error bound is
never trusted for the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import collect_bounded

# Probabilities at which the sketch is read to build a bracket.
_GRID = [i / 1000 for i in range(1001)]
_ACCURACY = 20_000
# A bracket holding at most this many values per group is sorted directly.
MAX_VALUES_PER_GROUP = 100_000
_MAX_ROUNDS = 6

_GROUP = "_qgroup"
_X = "_qx"


def _positions(n: int, q: float) -> tuple[int, int, float]:
    pos = q * (n - 1)
    k0 = math.floor(pos)
    frac = pos - k0
    k1 = k0 + 1 if frac > 0 and k0 + 1 < n else k0
    return k0, k1, frac


def interpolate(v0: Column, v1: Column, frac: Column) -> Column:
    """Linear interpolation between neighbours; towards an infinity gives it."""
    inf = F.lit(float("inf"))
    return (
        F.when((frac == 0) | (v0 == v1), v0)
        .when((v0 == -inf) & (v1 == inf), F.lit(None).cast("double"))
        .when(v1 == inf, inf)
        .when(v0 == -inf, -inf)
        .otherwise(v0 + (v1 - v0) * frac)
    )


def _first_probs(q: float) -> list[float]:
    """Probabilities read from the first sketch: just around ``q``."""
    step = 4.0 / _ACCURACY
    return [max(0.0, q - step), min(1.0, q + step)]


def _bracket_from_sketch(probs: list[float], sketch: list[float], lo_rank: float, hi_rank: float,
                         size: int):
    """Pick sketch values whose ranks safely enclose ``[lo_rank, hi_rank]``.

    ``None`` on a side means unbounded there.
    """
    margin = 2.0 / _ACCURACY + 1.0 / max(size, 1)
    lo = None
    hi = None
    p_lo = lo_rank / max(size - 1, 1) - margin
    p_hi = hi_rank / max(size - 1, 1) + margin
    for p, v in zip(probs, sketch):
        if p <= p_lo:
            lo = v
        if p >= p_hi and hi is None:
            hi = v
    return lo, hi


def _in_bracket(x: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (x >= lo)) & (hi.isNull() | (x <= hi))


def _match(x: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the keys of ``x`` stay."""
    named = other.withColumnsRenamed({k: f"_other_{i}" for i, k in enumerate(keys)})
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_other_{i}"))
    return x.join(F.broadcast(named), same, how).drop(*(f"_other_{i}" for i in range(len(keys))))


def exact_quantile(
    df: DataFrame,
    value: Column | str,
    q: float,
    by: list[str] | tuple[str, ...] = (),
    *,
    max_values_per_group: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Exact ``q`` quantile of the non-null values of ``value`` per group.

    Linear interpolation at position ``q * (n - 1)`` of the ascending values
    (the pandas/NumPy default). Infinities count as values. Returns the
    columns ``by..., value_count, quantile``; groups without values are absent.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    by = list(by)
    value = F.col(value) if isinstance(value, str) else value
    x = df.select(*by, value.cast("double").alias(_X)).where(
        F.col(_X).isNotNull() & ~F.isnan(_X)
    )
    if not by:
        x = x.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    else:
        keys = by

    # Groups small enough to sort whole are finished in Spark alone: their
    # values are sorted per group and the positions follow from the array
    # size. Only large groups come to the
    # driver, as counts and sketch values, to be narrowed by brackets. The
    # first pass reads the sketch only near q (cheap); passes inside a
    # bracket, where each group's relative rank differs, read the full grid.
    # Where even the large groups are too many for the driver, there are enough
    # of them to keep all tasks busy with one group's counted values each.
    probs = _first_probs(q)
    stats = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(_X, probs, _ACCURACY).alias("sketch"),
    )
    first = collect_bounded(stats.where(F.col("n") > max_values_per_group))
    if first is None:
        position = F.lit(q) * (F.col("value_count") - 1)
        return _at_ranks(
            x.groupBy(*keys, _X).agg(F.count(F.lit(1)).alias("_times"))
            .withColumn("value_count", F.sum("_times").over(Window.partitionBy(*keys)))
            .withColumns({"_r0": F.floor(position), "_r1": F.ceil(position), "_frac": position - F.floor(position)}),
            keys,
        )
    if not first:
        return _sorted_small_groups(x, keys, q, by)
    spark = df.sparkSession
    key_schema = ", ".join(f"`{k}` {x.schema[k].dataType.simpleString()}" for k in keys)
    large_keys = spark.createDataFrame([[r[k] for k in keys] for r in first], key_schema)
    small = _sorted_small_groups(_match(x, large_keys, keys, "left_anti"), keys, q, by)
    x = _match(x, large_keys, keys)

    # Per-group state. "lo/hi/below/inside" is a bracket whose counts were
    # verified exactly; "proposal" is a narrower bracket read from a sketch.
    state = {}
    for r in first:
        key = tuple(r[k] for k in keys)
        n = r["n"]
        k0, k1, frac = _positions(n, q)
        state[key] = dict(n=n, k0=k0, k1=k1, frac=frac, lo=None, hi=None, below=0, inside=n,
                          proposal=_bracket_from_sketch(probs, r["sketch"], k0, k1, n))

    def bracket_frame(groups, bounds):
        rows = [list(k) + list(bounds(state[k])) for k in groups]
        return spark.createDataFrame(rows, key_schema + ", _lo double, _hi double")

    for _ in range(_MAX_ROUNDS):
        proposed = [k for k, st in state.items() if st["proposal"] is not None]
        if not proposed:
            break
        counted = (
            _match(x, bracket_frame(proposed, lambda st: st["proposal"]), keys)
            .groupBy(*keys)
            .agg(
                F.count_if(F.col("_lo").isNotNull() & (F.col(_X) < F.col("_lo"))).alias("below"),
                F.count_if(_in_bracket(F.col(_X), F.col("_lo"), F.col("_hi"))).alias("inside"),
            )
            .collect()
        )
        refine = []
        for r in counted:
            key = tuple(r[k] for k in keys)
            st = state[key]
            lo, hi = st["proposal"]
            st["proposal"] = None
            below, inside = r["below"], r["inside"]
            # Keep the narrower bracket only if it provably holds both ranks.
            if below <= st["k0"] and below + inside > st["k1"] and inside < st["inside"]:
                st.update(lo=lo, hi=hi, below=below, inside=inside)
                if inside > max_values_per_group and not (lo is not None and lo == hi):
                    refine.append(key)
        if not refine:
            break
        sketches = (
            _match(x, bracket_frame(refine, lambda st: (st["lo"], st["hi"])), keys)
            .where(_in_bracket(F.col(_X), F.col("_lo"), F.col("_hi")))
            .groupBy(*keys)
            .agg(F.percentile_approx(_X, _GRID, _ACCURACY).alias("sketch"))
            .collect()
        )
        for r in sketches:
            key = tuple(r[k] for k in keys)
            st = state[key]
            lo, hi = _bracket_from_sketch(
                _GRID, r["sketch"], st["k0"] - st["below"], st["k1"] - st["below"], st["inside"]
            )
            st["proposal"] = (lo if lo is not None else st["lo"], hi if hi is not None else st["hi"])

    rows = []
    for k, st in state.items():
        rows.append(list(k) + [st["n"], st["lo"], st["hi"], st["k0"] - st["below"],
                               st["k1"] - st["below"], st["frac"]])
    info = spark.createDataFrame(
        rows,
        key_schema + ", value_count long, _lo double, _hi double, _r0 long, _r1 long,"
        " _frac double",
    )
    inside = (
        _match(x, info, keys)
        .where(_in_bracket(F.col(_X), F.col("_lo"), F.col("_hi")))
        .groupBy(*keys, _X, "value_count", "_r0", "_r1", "_frac")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    out = _at_ranks(inside, keys)
    if not by:
        out = out.drop(_GROUP)
    return small.unionByName(out)


def _at_ranks(counted: DataFrame, keys: list[str]) -> DataFrame:
    """The quantile per group from its distinct values, their counts and the two ranks around it."""
    counted = counted.withColumn("_until", F.sum("_times").over(Window.partitionBy(*keys).orderBy(_X)))

    def value_at(rank: str) -> Column:
        return F.max(F.when((F.col(rank) < F.col("_until")) & (F.col(rank) >= F.col("_until") - F.col("_times")), F.col(_X)))

    return (
        counted.groupBy(*keys, "value_count", "_frac")
        .agg(value_at("_r0").alias("_v0"), value_at("_r1").alias("_v1"))
        .select(*keys, "value_count", interpolate(F.col("_v0"), F.col("_v1"), F.col("_frac")).alias("quantile"))
    )


def _sorted_small_groups(x: DataFrame, keys: list[str], q: float, by: list[str]) -> DataFrame:
    """Exact quantile of groups small enough to sort whole, all in Spark."""
    sorted_vals = x.groupBy(*keys).agg(F.sort_array(F.collect_list(_X)).alias("_vals"))
    n = F.size("_vals")
    pos = F.lit(q) * (n - 1)
    k0 = F.floor(pos)
    frac = pos - k0
    v0 = F.element_at("_vals", (k0 + 1).cast("int"))
    v1 = F.element_at("_vals", F.least(k0 + 2, n).cast("int"))
    out = sorted_vals.select(*keys, n.cast("long").alias("value_count"),
                             interpolate(v0, v1, frac).alias("quantile"))
    return out if by else out.drop(_GROUP)


def exact_quantile_value(df: DataFrame, value: Column | str, q: float) -> tuple[int, float | None]:
    """Table-wide exact quantile as a driver-side ``(count, value)`` pair.

    Used where the value is a parameter of a later step (a cap, a threshold).
    """
    rows = exact_quantile(df, value, q).collect()
    if not rows:
        return 0, None
    return rows[0]["value_count"], rows[0]["quantile"]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns in one pass (columns unpivoted into groups)."""
    long = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                for c in columns
            ])
        ).alias("kv")
    ).select("kv.column_name", "kv.v")
    result = {c: None for c in columns}
    for r in exact_quantile(long, "v", 0.5, by=["column_name"]).collect():
        result[r["column_name"]] = r["quantile"]
    return result


def approx_quantiles(df: DataFrame, value: Column | str, qs: list[float], accuracy: int = 10_000):
    """Approximate quantiles (rank error at most ``n / accuracy``) of finite values.

    Returns one row per requested probability with columns ``q`` and ``value``.
    """
    value = F.col(value) if isinstance(value, str) else value
    finite = df.select(value.cast("double").alias(_X)).where(
        F.col(_X).isNotNull() & ~F.isnan(_X) & (F.abs(_X) != F.lit(float("inf")))
    )
    agg = finite.agg(F.percentile_approx(_X, qs, accuracy).alias("vals"))
    return agg.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("value"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))
