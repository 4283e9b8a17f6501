"""Small hand-checked cases: fills, window warm-up, zero division, gates, schema edges."""

from __future__ import annotations

import math

import pytest
from tessera.functions.arith import safe_divide
from tessera.operators.cleaning import MissingColumnsError
from tessera.operators.fill import fill_gaps
from tessera.operators.quantiles import exact_quantile_value
from tessera.operators.quality import COUNTRY_PASS_MESSAGE, decide, validation_report
from tessera.plans import country, market

BARS_SCHEMA = (
    "seq long, index_name string, trade_date string, open_px double, high_px double, "
    "low_px double, close_px double"
)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_fill_table_wide_crosses_series_but_per_series_does_not(spark):
    rows = [(1, "A", 100.0), (2, "B", 200.0), (3, "A", 110.0), (4, "B", None), (5, "A", 99.0), (6, "B", 220.0)]
    df = spark.createDataFrame(rows, "seq long, index_name string, close_px double")
    wide = {r.seq: r.close_px for r in fill_gaps(df, "seq").collect()}
    per = {r.seq: r.close_px for r in fill_gaps(df, "seq", ["close_px"], partition_by=["index_name"]).collect()}
    assert wide[4] == 110.0
    assert per[4] == 200.0
    bars = spark.createDataFrame(
        [(s, n, f"d{s}", c, c, c, c) for s, n, c in rows], BARS_SCHEMA
    )
    daily = {r.seq: r.daily_return for r in market.indicators(market.clean_prices(bars), ["daily_return"]).collect()}
    assert approx(daily[4], -0.45)
    assert approx(daily[6], 1.0)


def test_window_warm_up(spark):
    bars = spark.createDataFrame(
        [(i, "S", f"d{i:02d}", float(i), float(i), float(i), float(i)) for i in range(1, 41)], BARS_SCHEMA
    )
    out = {r.seq: r for r in market.indicators(bars).collect()}
    assert out[1].daily_return is None and out[1].weekly_return is None
    assert approx(out[2].daily_return, 1.0)
    assert approx(out[6].daily_return, 0.2) and approx(out[6].weekly_return, 5.0)
    assert out[6]["7_day_moving_avg"] is None
    assert approx(out[7]["7_day_moving_avg"], 4.0) and out[7]["7_day_volatility"] is None
    assert approx(out[8]["7_day_volatility"], 0.303145)
    assert approx(out[30]["7_day_volatility"], 0.003236) and out[30]["30_day_volatility"] is None
    assert approx(out[30]["30_day_moving_avg"], 15.5)
    assert approx(out[31]["30_day_volatility"], 0.192994)
    assert approx(out[40]["30_day_volatility"], 0.020514) and approx(out[40]["30_day_moving_avg"], 25.5)


def test_zero_division_rule(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (5.0, None), (6.0, 3.0)], "a double, b double")
    got = [r.q for r in df.select(safe_divide("a", "b").alias("q")).collect()]
    assert got == [float("inf"), float("-inf"), None, None, 2.0]
    bars = spark.createDataFrame(
        [(1, "S", "d1", 1.0, 1.0, 1.0, 1.0), (2, "S", "d2", 0.0, 0.0, 0.0, 0.0), (3, "S", "d3", 2.0, 2.0, 2.0, 2.0)],
        BARS_SCHEMA,
    )
    got = [r.daily_return for r in market.indicators(bars, ["daily_return"]).orderBy("seq").collect()]
    assert got == [None, -1.0, float("inf")]


def test_rolling_frame_with_infinity_is_null(spark):
    closes = [1.0, 0.0] + [float(i) for i in range(1, 10)]
    bars = spark.createDataFrame(
        [(i, "S", f"d{i}", c, c, c, c) for i, c in enumerate(closes)], BARS_SCHEMA
    )
    out = {r.seq: r["7_day_volatility"] for r in market.indicators(bars).collect()}
    # Returns at seq 2 are +inf; every 7-frame covering it is null.
    assert all(out[s] is None for s in range(2, 9))
    assert out[9] is not None


def test_market_validation_failure_report(spark):
    rows = [
        (1, "A", "2024-01-01", None, 11.0, 9.0, 10.0),
        (2, "A", "2024-01-02", 10.0, 12.0, -1.0, 11.0),
        (3, "A", None, 11.0, 13.0, 10.0, 12.0),
    ]
    cleaned = market.clean_prices(spark.createDataFrame(rows, BARS_SCHEMA))
    checks = market.market_checks(cleaned.columns)
    verdict = decide(validation_report(cleaned, checks), checks, "Validation passed.")
    assert not verdict.passed
    assert verdict.lines == [
        "Error: Missing values detected.",
        "Error: Negative values found in Low column.",
        "Error: Duplicate dates detected in Index Name and Date combination.",
    ]


AREA_SCHEMA = "seq long, country string, region string, population double, gdp double, surface_area double"
F4 = [
    (1, "A", None, 10.0, 100.0, 5.0),
    (2, "B", "East", 20.0, 400.0, 4.0),
    (3, "C", "East", None, 600.0, 10.0),
    (4, "D", "West", 40.0, None, 8.0),
    (5, "E", "West", 50.0, 5000.0, 25.0),
]


def test_strict_job_blocks_on_outliers(spark):
    rows = country.strict_rows(spark.createDataFrame(F4, AREA_SCHEMA))
    got = {r.country: r for r in rows.collect()}
    assert sorted(got) == ["A", "B", "E"]
    assert [got[c].gdp_per_capita for c in "ABE"] == [10.0, 20.0, 100.0]
    assert [got[c].population_density for c in "ABE"] == [2.0, 5.0, 2.0]
    assert [got[c].regional_gdp_ratio for c in "ABE"] == [None, 1.0, 1.0]
    assert approx(exact_quantile_value(rows, "gdp_per_capita", 0.99)[1], 98.4)
    checks = country.strict_checks(rows)
    verdict = decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE)
    assert not verdict.passed
    assert verdict.lines == ["Error: Missing values detected.", "Warning: High outliers detected in GDP per capita."]


def test_strict_job_passes_without_outliers(spark):
    rows = [(1, "A", "East", 10.0, 100.0, 5.0), (2, "B", "East", 10.0, 1000.0, 5.0), (3, "C", "West", 10.0, 1000.0, 5.0)]
    cleaned = country.strict_rows(spark.createDataFrame(rows, AREA_SCHEMA))
    checks = country.strict_checks(cleaned)
    verdict = decide(validation_report(cleaned, checks), checks, COUNTRY_PASS_MESSAGE)
    assert verdict.passed and verdict.lines == [COUNTRY_PASS_MESSAGE]


def test_repair_job_values_and_summary(spark):
    rows, stats = country.repaired_rows(spark.createDataFrame(F4, AREA_SCHEMA))
    assert stats["medians"] == {"population": 30.0, "gdp": 500.0, "surface_area": 8.0}
    assert approx(stats["cap"], 96.8)
    got = {r.country: r for r in rows.collect()}
    assert [got[c].region for c in "ABCDE"] == ["East", "East", "East", "West", "West"]
    assert [got[c].gdp_per_capita for c in "ABCD"] == [10.0, 20.0, 20.0, 12.5]
    assert approx(got["E"].gdp_per_capita, 96.8)
    expected_share = [0.090909, 0.363636, 0.545455, 0.090909, 0.909091]
    assert all(approx(got[c].regional_gdp_ratio, e) for c, e in zip("ABCDE", expected_share))
    checks = country.repair_checks(rows)
    assert decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE).passed
    s = country.summary(rows).collect()[0]
    assert s.total_countries == 5 and approx(s.average_gdp_per_capita, 31.86)
    assert approx(s.average_population_density, 3.4)
    assert s.total_gdp == 6600.0 and s.total_population == 150.0


def test_repair_job_fails_on_negative_area(spark):
    bad = [r if r[1] != "B" else (2, "B", "East", 20.0, 400.0, -4.0) for r in F4]
    rows, _ = country.repaired_rows(spark.createDataFrame(bad, AREA_SCHEMA))
    checks = country.repair_checks(rows)
    verdict = decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE)
    assert not verdict.passed
    assert verdict.lines == ["Error: Negative values found in surface_area column."]


def test_required_columns_are_exact(spark):
    df = spark.createDataFrame([(1, 10.0, 5.0, 100.0)], "seq long, population double, surface_area double, GDP double")
    with pytest.raises(MissingColumnsError) as err:
        country.strict_rows(df)
    assert "GDP" in str(err.value) and "gdp" in str(err.value)


def test_no_region_means_no_share_column(spark):
    df = spark.createDataFrame([(1, 10.0, 100.0, 5.0)], "seq long, population double, gdp double, surface_area double")
    assert "regional_gdp_ratio" not in country.strict_rows(df).columns


def test_empty_after_drop_summarises_to_zero(spark):
    df = spark.createDataFrame([(1, "A", "East", None, 1.0, 1.0)], AREA_SCHEMA)
    rows = country.strict_rows(df)
    s = country.summary(rows).collect()[0]
    assert s.total_countries == 0 and s.total_gdp == 0.0 and s.total_population == 0.0
    assert s.average_gdp_per_capita is None
    checks = country.strict_checks(rows)
    assert decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE).passed


def test_all_missing_column_stays_missing(spark):
    df = spark.createDataFrame(
        [(1, "A", "East", 10.0, 100.0, None), (2, "B", "East", 20.0, 200.0, None)], AREA_SCHEMA
    )
    rows, stats = country.repaired_rows(df)
    assert stats["medians"]["surface_area"] is None
    assert all(r.surface_area is None for r in rows.collect())
    checks = country.repair_checks(rows)
    assert not decide(validation_report(rows, checks), checks, COUNTRY_PASS_MESSAGE).passed


def test_null_keys_count_as_duplicates(spark):
    rows = [(1, "A", None, 1.0, 1.0, 1.0, 1.0), (2, "A", None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    report = {r.check: r.violations for r in market.market_report(df).collect()}
    assert report["duplicate_key"] == 1


def test_cap_never_raises_and_keeps_nulls(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)] + [(None,)], "x double")
    from tessera.operators.cleaning import cap_at_quantile

    capped, cap = cap_at_quantile(df, "x", 0.99)
    assert approx(cap, 98.01)
    vals = [r.x for r in capped.collect()]
    assert None in vals
    assert max(v for v in vals if v is not None) == cap
    assert all(v == float(i) for i, v in enumerate(vals[:99]))
