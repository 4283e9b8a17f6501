"""Reports that roll the country statistics up from reporting units.

A unit may be listed several times for a year; the last usable line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.arith import ratio_minus_one, safe_divide
from tessera.operators.cleaning import require_columns
from tessera.operators.fill import DEFAULT_BUCKET_ROWS, order_buckets
from tessera.plans.country import ORDER, REQUIRED, load_areas
from tessera.session import SMALL_SIDE_ROWS, collect_bounded, read_table


def latest_per_unit(areas: DataFrame, columns: list[str]) -> DataFrame:
    """``area_code``, ``year`` and ``columns`` of each unit's last line for each year."""
    last = F.max_by(F.struct(*columns), ORDER).alias("_last")
    return areas.groupBy("area_code", "year").agg(last).select("area_code", "year", "_last.*")


def country_growth(areas: DataFrame) -> DataFrame:
    """Per country and year: totals, ratios, and growth over the units that also counted the year before.

    Lines count if all three measures are present and none is negative. A unit that
    enters or leaves the statistics, or changes country, does not move the growth.
    """
    require_columns(areas, REQUIRED)
    usable = areas.where((F.col("population") >= 0) & (F.col("gdp") >= 0) & (F.col("surface_area") >= 0))
    units = latest_per_unit(usable, ["country_code", *REQUIRED])
    own = Window.partitionBy("area_code", "country_code").orderBy("year")
    matched = F.lag("year").over(own) == F.col("year") - 1
    units = units.withColumn("matched", F.coalesce(matched, F.lit(False))).withColumns(
        {f"{c}_before": F.lag(c).over(own) for c in ("gdp", "population")}
    )

    def of_matched(column: str):
        return F.sum(F.when(F.col("matched"), F.col(column)))

    totals = units.groupBy("country_code", "year").agg(
        F.count("*").alias("areas"),
        *(F.sum(c).alias(c) for c in REQUIRED),
        F.count_if("matched").alias("matched_areas"),
        *(of_matched(c).alias(f"_{c}") for c in ("gdp", "gdp_before", "population", "population_before")),
    )
    return totals.select(
        "country_code", "year", "areas", *REQUIRED,
        safe_divide("gdp", "population").alias("gdp_per_capita"),
        safe_divide("population", "surface_area").alias("population_density"),
        "matched_areas",
        ratio_minus_one("_gdp", "_gdp_before").alias("gdp_growth"),
        ratio_minus_one("_population", "_population_before").alias("population_growth"),
    )


def country_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries per year with like-for-like growth."""
    return country_growth(load_areas(spark, root))


def living_conditions(areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Life expectancy and unemployment, weighted by residents, at three levels.

    Levels are year, listed region, and income group within it. A missing region or
    income group is a group of its own; ``level`` tells it from a subtotal. The rows are
    added up once for the finest level, and the others from its few sums.
    """
    measures = ["life_expectancy", "unemployment_rate"]
    units = latest_per_unit(areas.where(F.col("population") > 0), ["country_code", "population", *measures])
    listed = countries.select("country_code", "region", "income_group")
    small = collect_bounded(listed, SMALL_SIDE_ROWS)
    if small is not None:
        listed = F.broadcast(areas.sparkSession.createDataFrame(small, listed.schema))

    sums = {"areas": F.count("*"), "population": F.sum("population")}
    for c in measures:
        sums[f"{c}_total"] = F.sum(F.col(c) * F.col("population"))
        sums[f"{c}_residents"] = F.sum(F.when(F.col(c).isNotNull(), F.col("population")))
    finest = units.join(listed, "country_code", "left").groupBy("year", "region", "income_group").agg(*(v.alias(k) for k, v in sums.items()))
    keys = [F.col(c) for c in ("year", "region", "income_group")]
    level = F.when(F.grouping("income_group") == 0, "income_group").when(F.grouping("region") == 0, "region").otherwise("year")
    return (
        finest.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *(F.sum(k).alias(k) for k in sums))
        .select("level", "year", "region", "income_group", "areas", "population", *((F.col(f"{c}_total") / F.col(f"{c}_residents")).alias(c) for c in measures))
    )


def living_conditions_report(spark: SparkSession, root: str) -> DataFrame:
    """Living conditions per year, by listed region and income group, with subtotals."""
    return living_conditions(load_areas(spark, root), read_table(spark, root, "countries"))


def inequality(areas: DataFrame, target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per country and year: how unevenly GDP is spread over residents, judged by their units.

    Units are put in order of GDP per resident, in buckets of about ``target_rows``. Each
    unit then needs only the residents and GDP of all poorer ones: the running sums within
    its bucket plus the totals of the buckets below. So no task holds a whole country, and
    no two units are ever paired.
    """
    usable = areas.where((F.col("population") > 0) & (F.col("gdp") > 0))
    each = F.col("gdp") / F.col("population")
    bucket = order_buckets(usable, each, target_rows)
    units = latest_per_unit(usable, ["country_code", "population", "gdp"]).withColumn("bucket", F.lit(0) if bucket is None else bucket)

    country = ["country_code", "year"]
    measures = ("population", "gdp")
    buckets = units.groupBy(*country, "bucket").agg(*(F.sum(c).alias(c) for c in measures))
    whole = Window.partitionBy(*country)
    below = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *country, "bucket",
        *(F.coalesce(F.sum(c).over(below), F.lit(0.0)).alias(f"{c}_below") for c in measures),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in measures),
    )
    poorer = Window.partitionBy(*country, "bucket").orderBy(each, "area_code").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.withColumns({f"{c}_beside": F.coalesce(F.sum(c).over(poorer), F.lit(0.0)) for c in measures})
    placed = placed.join(buckets, [*country, "bucket"]).withColumns({f"{c}_poorer": F.col(f"{c}_below") + F.col(f"{c}_beside") for c in measures})

    spread = F.col("gdp") * F.col("population_poorer") - F.col("population") * F.col("gdp_poorer")
    richer = F.col("population_total") - F.col("population_poorer") - F.col("population")
    in_top = F.greatest(F.least(0.1 * F.col("population_total") - richer, "population"), F.lit(0.0))
    totals = placed.groupBy(*country).agg(
        F.count("*").alias("areas"), *(F.sum(c).alias(c) for c in measures), F.sum(spread).alias("_spread"), F.sum(in_top * each).alias("_top")
    )
    # The limits hold by definition; rounding could miss them by a hair.
    return totals.select(
        *country, "areas", "population", "gdp", each.alias("gdp_per_capita"),
        F.greatest(F.col("_spread") / F.col("population") / F.col("gdp"), F.lit(0.0)).alias("gini"),
        F.greatest(F.col("_top") / F.col("gdp"), F.lit(0.1)).alias("top_tenth_share"),
    )


def country_inequality_report(spark: SparkSession, root: str) -> DataFrame:
    """Gini index and the richest tenth's share of GDP, per country and year."""
    return inequality(load_areas(spark, root))
