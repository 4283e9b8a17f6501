"""Reporting units grouped with their peers: units of like wealth, density and living conditions.

Each unit's newest complete line gives four features. They are scaled to a common
spread, and k-means finds the groups.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import impute_median, require_columns
from tessera.plans.country import ORDER, REQUIRED, load_areas
from tessera.session import materialize, one_row

#: Features as SQL expressions over the statistics.
FEATURES = {
    "gdp_per_capita": "ln(gdp / population)",
    "population_density": "ln(population / surface_area)",
    "life_expectancy": "life_expectancy",
    "unemployment_rate": "unemployment_rate",
}
SCALED = [f"scaled_{name}" for name in FEATURES]
GROUPS = 8


def scaled_features(areas: DataFrame) -> DataFrame:
    """``area_code``, ``year`` and the features, each with mean 0 and deviation 1.

    Gaps take the feature's median. A feature that is constant or has no values is 0.
    """
    require_columns(areas, REQUIRED)
    usable = areas.where((F.col("population") > 0) & (F.col("gdp") > 0) & (F.col("surface_area") > 0))
    line = F.struct("year", *(F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()))
    newest = usable.groupBy("area_code").agg(F.max_by(line, F.struct("year", ORDER)).alias("line")).select("area_code", "line.*")
    filled, _ = impute_median(materialize(newest), list(FEATURES))
    spread = one_row(filled.agg(*(f(name).alias(f"{f.__name__}_{name}") for name in FEATURES for f in (F.min, F.max, F.avg, F.stddev_pop))))

    def scaled(name: str):
        if spread[f"min_{name}"] == spread[f"max_{name}"]:
            return F.lit(0.0)
        return (F.col(name) - spread[f"avg_{name}"]) / spread[f"stddev_pop_{name}"]

    return filled.select("area_code", "year", *(scaled(name).alias(f"scaled_{name}") for name in FEATURES))


def peer_groups(areas: DataFrame, groups: int = GROUPS, seed: int = 7) -> DataFrame:
    """The scaled features with ``peer_group`` (from 1) and the distance to the group's centre."""
    units = materialize(scaled_features(areas))
    if units.isEmpty():
        return units.withColumns({"peer_group": F.lit(0), "peer_distance": F.lit(0.0)})
    points = VectorAssembler(inputCols=SCALED, outputCol="_point").transform(units)
    # The row solver also copes with fewer different units than groups.
    model = KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, solver="row", featuresCol="_point", predictionCol="_group").fit(points)
    grouped = model.transform(points).select(*units.columns, (F.col("_group") + 1).alias("peer_group"))
    # The centres of the groups as they are now: one row each.
    centres = grouped.groupBy("peer_group").agg(*(F.avg(c).alias(f"_{c}") for c in SCALED))
    distance = F.sqrt(sum((F.col(c) - F.col(f"_{c}")) ** 2 for c in SCALED))
    return grouped.join(F.broadcast(centres), "peer_group").select(*units.columns, "peer_group", distance.alias("peer_distance"))


def area_peer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each reporting unit with its scaled features and its group of peers."""
    return peer_groups(load_areas(spark, root))
