"""Model-based GDP imputation beats the median on held-out rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.imputation import impute_with_model
from tessera.plans import country


def test_model_beats_median_on_held_out_gdp(spark, data_dir):
    areas = country.load_areas(spark, os.path.join(data_dir, "sf0.01")).select(
        "seq", "region", "year", "population", "surface_area", "gdp"
    )
    held = F.xxhash64("seq") % 5 == 0
    truth = areas.where(held & (F.col("gdp") > 0)).select("seq", F.col("gdp").alias("truth"))
    masked = areas.withColumn("gdp", F.when(held, None).otherwise(F.col("gdp")))
    filled = impute_with_model(masked, "gdp", **country.GDP_MODEL_FEATURES)
    median = masked.agg(F.median("gdp")).collect()[0][0]
    err = filled.join(truth, "seq").agg(
        F.median(F.abs(F.log(F.col("gdp") / F.col("truth")))).alias("model"),
        F.median(F.abs(F.log(F.lit(median) / F.col("truth")))).alias("median"),
    ).collect()[0]
    assert err.model < 0.8 * err.median
    kept = filled.join(areas.select("seq", F.col("gdp").alias("orig")), "seq").where(
        ~held & F.col("orig").isNotNull()
    )
    assert kept.where(~F.col("gdp").eqNullSafe(F.col("orig"))).count() == 0
    assert {r.gdp_source for r in filled.collect()} <= {"reported", "model", "median"}
