"""Column functions: the zero-division rule and NaN/infinity handling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions.arith import finite_or_null, nan_to_null, ratio_minus_one, safe_divide


def test_safe_divide_rules(spark):
    inf = float("inf")
    rows = [(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 0.0), (5.0, None), (inf, inf), (1.0, 4.0),
            (float("nan"), 2.0), (-0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r.q for r in df.select(safe_divide("a", "b").alias("q")).collect()]
    assert got == [inf, -inf, None, None, None, None, 0.25, None, None]
    nulls = [r.q for r in df.select(safe_divide("a", "b", on_zero="null").alias("q")).collect()]
    assert nulls[:3] == [None, None, None]


def test_ratio_minus_one_and_masks(spark):
    df = spark.createDataFrame([(2.0, 1.0), (0.0, 0.0), (1.0, 0.0)], "a double, b double")
    got = [r.r for r in df.select(ratio_minus_one("a", "b").alias("r")).collect()]
    assert got[0] == 1.0 and got[1] is None and math.isinf(got[2])
    vals = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    out = vals.select(nan_to_null("x").alias("n"), finite_or_null(F.col("x")).alias("f")).collect()
    assert [r.n for r in out][:2] == [1.0, None] and math.isinf(out[2].n)
    assert [r.f for r in out] == [1.0, None, None, None, None]
