"""Country statistics jobs over ``area_stats`` (one line per reporting unit and year).

Two jobs share the same steps with different repair policies:

* the strict job requires the three measures, drops incomplete rows, adds
  GDP per capita, population density and each row's share of its region's
  GDP, and validates with an outlier check that blocks the summary;
* the repairing job imputes exact medians, fills remaining gaps in file order
  (forward, then backward for leading gaps), adds the ratios, caps GDP per
  capita at its exact 99th percentile, adds the regional share and validates
  without the outlier check.

Each writes the cleaned table and the report, and the one-row summary only on
a pass (``run_country_job``). Functions taking ``(spark, root)`` return the
query results as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arith import nan_to_null, safe_divide
from tessera.operators.cleaning import (
    cap_upper,
    drop_incomplete,
    impute_median,
    impute_with,
    require_columns,
)
from tessera.operators.features import add_ratio, add_share_of_group
from tessera.operators.fill import fill_both_ways
from tessera.operators.profile import missing_profile, repeated_rows, sign_profile
from tessera.operators.quality import (
    missing_check,
    negative_check,
    upper_outlier_check,
    validation_report,
)
from tessera.operators.quantiles import (
    approx_quantiles,
    exact_medians,
    exact_quantile,
    exact_quantile_value,
)
from tessera.session import SMALL_SIDE_ROWS, collect_bounded, materialize, read_table
from tessera.sources.csv import read_csv

REQUIRED = ["population", "gdp", "surface_area"]
ORDER = "seq"
SUMMARY_COLUMNS = [
    "total_countries",
    "average_gdp_per_capita",
    "average_population_density",
    "total_gdp",
    "total_population",
]


def load_areas(spark: SparkSession, root: str) -> DataFrame:
    """The raw statistics table."""
    return read_table(spark, root, "area_stats")


def gdp_per_capita():
    return safe_divide("gdp", "population")


# --- building blocks ----------------------------------------------------------------

def with_ratios(df: DataFrame) -> DataFrame:
    df = add_ratio(df, "gdp", "population", "gdp_per_capita")
    return add_ratio(df, "population", "surface_area", "population_density")


def with_regional_share(df: DataFrame) -> DataFrame:
    """Add ``regional_gdp_ratio`` when the table has a ``region`` column."""
    if "region" not in df.columns:
        return df
    return add_share_of_group(df, "gdp", ["region"], "regional_gdp_ratio")


def strict_rows(areas: DataFrame) -> DataFrame:
    """The strict job's cleaned table."""
    require_columns(areas, REQUIRED)
    kept = drop_incomplete(areas, REQUIRED)
    return with_regional_share(with_ratios(kept))


def repaired_rows(areas: DataFrame) -> tuple[DataFrame, dict]:
    """The repairing job's cleaned table and the statistics it used.

    Step order matters: medians, forward fill, backward fill, ratios, cap,
    regional share. Only GDP per capita is capped.
    """
    require_columns(areas, REQUIRED)
    imputed, medians = impute_median(areas, REQUIRED)
    # The filled table feeds two more passes (the cap, the regional totals)
    # and the result: compute the fill windows once.
    filled = materialize(fill_both_ways(imputed, ORDER))
    ratios = with_ratios(filled)
    _, cap = exact_quantile_value(ratios, "gdp_per_capita", 0.99)
    capped = cap_upper(ratios, "gdp_per_capita", cap)
    return with_regional_share(capped), {"medians": medians, "cap": cap}


def strict_checks(rows: DataFrame) -> list:
    _, cap = exact_quantile_value(rows, "gdp_per_capita", 0.99)
    return [
        missing_check(rows.columns),
        *[negative_check(c) for c in REQUIRED],
        upper_outlier_check("gdp_per_capita", cap),
    ]


def repair_checks(rows: DataFrame) -> list:
    return [missing_check(rows.columns), *[negative_check(c) for c in REQUIRED]]


def summary(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count, mean GDP per capita and density, total GDP and population.

    Means and totals skip nulls (an infinity gives infinity; opposite infinities
    give null); totals are 0 when there is no value. Sums run in double.
    """

    def total(column: str):
        return F.when(F.count(column) == 0, F.lit(0.0)).otherwise(nan_to_null(F.sum(F.col(column).cast("double"))))

    aggs = [
        F.count(F.lit(1)).alias("total_countries"),
        nan_to_null(F.avg("gdp_per_capita")).alias("average_gdp_per_capita"),
        nan_to_null(F.avg("population_density")).alias("average_population_density"),
        total("gdp").alias("total_gdp"),
        total("population").alias("total_population"),
    ]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


# --- queries --------------------------------------------------------------------------

def area_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the statistics table."""
    return missing_profile(load_areas(spark, root))


def area_negative_check(spark: SparkSession, root: str) -> DataFrame:
    """Negative and zero counts of population, GDP and surface area."""
    return sign_profile(load_areas(spark, root), REQUIRED)


def require_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Presence of each required column (exact, case-sensitive), from the schema only."""
    areas = load_areas(spark, root)
    rows = [(c, c in areas.columns) for c in REQUIRED]
    require_columns(areas, REQUIRED)
    return spark.createDataFrame(rows, "column_name string, present boolean")


def drop_incomplete_areas(spark: SparkSession, root: str) -> DataFrame:
    """Rows with population, GDP and surface area all present."""
    return drop_incomplete(load_areas(spark, root), REQUIRED)


def area_ratios(spark: SparkSession, root: str) -> DataFrame:
    """GDP per capita and population density per row."""
    return with_ratios(load_areas(spark, root)).select(
        "seq", "area_code", "year", "gdp_per_capita", "population_density"
    )


def regional_gdp_share(spark: SparkSession, root: str) -> DataFrame:
    """Each row's share of its region's GDP."""
    areas = load_areas(spark, root).select("seq", "region", "gdp")
    return add_share_of_group(areas, "gdp", ["region"], "regional_gdp_ratio")


def regional_population_share(spark: SparkSession, root: str) -> DataFrame:
    """Each row's share of its region's population."""
    areas = load_areas(spark, root).select("seq", "region", "population")
    return add_share_of_group(areas, "population", ["region"], "regional_population_ratio")


def median_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians of the three measures, as used for imputation."""
    m = exact_medians(load_areas(spark, root), REQUIRED)
    return spark.createDataFrame(
        [(m["population"], m["gdp"], m["surface_area"])],
        "population_median double, gdp_median double, surface_area_median double",
    )


def median_impute_areas(spark: SparkSession, root: str) -> DataFrame:
    """Nulls of the three measures replaced by each column's exact median."""
    return impute_median(load_areas(spark, root), REQUIRED)[0]


def _per_capita_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_areas(spark, root).select("seq", "area_code", "year", gdp_per_capita().alias("gdp_per_capita"))


def gdp_per_capita_p99(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99th percentile of GDP per capita over the whole table (one row)."""
    count, p99 = exact_quantile_value(_per_capita_rows(spark, root), "gdp_per_capita", 0.99)
    return spark.createDataFrame([(count, p99)], "value_count long, p99 double")


def gdp_per_capita_p99_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99th percentile of GDP per capita within each year."""
    q = exact_quantile(_per_capita_rows(spark, root), "gdp_per_capita", 0.99, by=["year"])
    return q.select("year", F.col("value_count").cast("long"), F.col("quantile").alias("p99"))


def cap_gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """GDP per capita capped at its exact 99th percentile."""
    rows = _per_capita_rows(spark, root)
    _, cap = exact_quantile_value(rows, "gdp_per_capita", 0.99)
    return cap_upper(rows, "gdp_per_capita", cap).select("seq", "gdp_per_capita")


def upper_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose GDP per capita lies strictly above its exact 99th percentile."""
    rows = _per_capita_rows(spark, root)
    _, cap = exact_quantile_value(rows, "gdp_per_capita", 0.99)
    if cap is None:
        return rows.where(F.lit(False)).withColumn("cap", F.lit(None).cast("double"))
    return rows.where(F.col("gdp_per_capita") > F.lit(cap)).withColumn("cap", F.lit(cap))


def area_stats_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Each statistics row with its country's name, listed region and income group."""
    areas = load_areas(spark, root).select("seq", "area_code", "country_code", "region")
    countries = read_table(spark, root, "countries").select(
        "country_code", "country_name", F.col("region").alias("listed_region"), "income_group"
    )
    small = collect_bounded(countries, SMALL_SIDE_ROWS)
    if small is not None:
        countries = F.broadcast(spark.createDataFrame(small, countries.schema))
    return areas.join(countries, "country_code", "left").select(
        "seq", "area_code", "country_code", "region", "country_name", "listed_region", "income_group"
    )


def area_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of lines equal in every column but ``seq``."""
    return repeated_rows(load_areas(spark, root), ["seq"], "seq").select(
        "area_code", "year", F.col("copies").cast("long"), "first_seq", "last_seq"
    )


def area_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Units with differing rows for the same year (exact copies do not count)."""
    areas = load_areas(spark, root)
    rest = [c for c in areas.columns if c not in ("seq", "area_code", "year")]
    return (
        areas.groupBy("area_code", "year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*rest)).alias("distinct_versions"),
        )
        .where(F.col("distinct_versions") > 1)
    )


def country_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """The strict job's cleaned rows."""
    return strict_rows(load_areas(spark, root))


def country_strict_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the strict job's rows: missing cells, negative measures, GDP per capita above its p99 (blocking)."""
    rows = strict_rows(load_areas(spark, root))
    return validation_report(rows, strict_checks(rows))


def country_summary_strict(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the strict job's rows, whatever the verdict."""
    return summary(strict_rows(load_areas(spark, root)))


def country_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The repairing job's cleaned rows."""
    return repaired_rows(load_areas(spark, root))[0]


def country_repair_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the repairing job's rows: missing cells and negative measures."""
    rows = repaired_rows(load_areas(spark, root))[0]
    return validation_report(rows, repair_checks(rows))


def country_summary_repair(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the repairing job's rows, whatever the verdict."""
    return summary(repaired_rows(load_areas(spark, root))[0])


def country_summary_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Summary metrics of the repairing job's rows per region as stored."""
    return summary(repaired_rows(load_areas(spark, root))[0], ["region"])


def country_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Summary metrics of the repairing job's rows per reference year."""
    return summary(repaired_rows(load_areas(spark, root))[0], ["year"])


# --- approximate variants for very large tables ------------------------------------------

def approx_gdp_per_capita_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles (1%, quartiles, 99%) of finite GDP per capita."""
    return approx_quantiles(_per_capita_rows(spark, root), "gdp_per_capita",
                            [0.01, 0.25, 0.5, 0.75, 0.99], accuracy=10_000)


def approx_cap_gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """GDP per capita capped at an approximate 99th percentile of its finite values."""
    rows = _per_capita_rows(spark, root)
    qs = approx_quantiles(rows, "gdp_per_capita", [0.99], accuracy=10_000).collect()
    cap = qs[0]["value"] if qs else None
    out = cap_upper(rows, "gdp_per_capita", cap)
    return out.select("seq", "gdp_per_capita", F.lit(cap).cast("double").alias("cap"))


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Median imputation with approximate medians (one sketch pass for all three)."""
    areas = load_areas(spark, root)
    r = areas.agg(*[
        F.percentile_approx(F.col(c), 0.5, 10_000).alias(c) for c in REQUIRED
    ]).collect()[0]
    return impute_with(areas.select("seq", *REQUIRED), {c: r[c] for c in REQUIRED})


# --- files ------------------------------------------------------------------------------

# Column types of the statistics file when it arrives as CSV (other columns stay text).
AREA_CSV_TYPES = {
    "year": "int", "population": "double", "gdp": "double", "surface_area": "double",
    "life_expectancy": "double", "unemployment_rate": "double",
}


def read_area_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the statistics file from CSV: typed columns, NA tokens as null,
    ``line_order`` in file order; fails unless the three measures exist."""
    return read_csv(spark, path, AREA_CSV_TYPES, multi_line=True, required=REQUIRED)


# --- model-based imputation ---------------------------------------------------------------

GDP_MODEL_FEATURES = {"log_features": ["population", "surface_area"], "numeric": ["year"],
                      "categorical": ["region"]}


def learned_gdp_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing GDP predicted from population, surface area, region and year.

    A log-linear regression fitted on the rows with positive GDP; rows it
    cannot score keep the median fallback. ``gdp_source`` tells which.
    """
    from tessera.operators.imputation import impute_with_model

    areas = load_areas(spark, root).select("seq", "area_code", "region", "year", *REQUIRED)
    return impute_with_model(areas, "gdp", **GDP_MODEL_FEATURES).select(
        "seq", "area_code", "year", "gdp", "gdp_source"
    )


# --- region consistency ----------------------------------------------------------------------

def normalized_region(c: str = "region"):
    """Region compared loosely: surrounding spaces removed, lower case."""
    return F.lower(F.trim(F.col(c)))


def area_region_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per country: how the typed region of its rows compares with the listed one.

    ``exact_match``: typed equals listed; ``spelling_variant``: equal only after
    trimming spaces and ignoring case; ``mismatch``: a different region;
    ``missing_region``: no typed region; ``unlisted``: typed, but the country
    has no listed region (or is not in the list).
    """
    rows = area_stats_with_country(spark, root)
    typed, listed = F.col("region"), F.col("listed_region")
    return rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(typed.isNull()).alias("missing_region"),
        F.count_if(typed == listed).alias("exact_match"),
        F.count_if((typed != listed) & (normalized_region("region") == normalized_region("listed_region")))
        .alias("spelling_variant"),
        F.count_if(normalized_region("region") != normalized_region("listed_region")).alias("mismatch"),
        F.count_if(typed.isNotNull() & listed.isNull()).alias("unlisted"),
    )


def regional_gdp_share_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Each row's share of its region's GDP, regions compared trimmed and case-free."""
    areas = load_areas(spark, root).select("seq", normalized_region().alias("region"), "gdp")
    return add_share_of_group(areas, "gdp", ["region"], "regional_gdp_ratio")
