"""Growth over matched units, and totals that agree at every level."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare
from tessera.operators import fill
from tessera.operators.cleaning import MissingColumnsError
from tessera.plans import country, country_reports, peers, reference_sql
from tessera.plans.country import load_areas

AREAS = "seq long, area_code string, country_code string, year int, population double, gdp double, surface_area double"


def test_units_that_enter_or_leave_do_not_move_growth(spark):
    # Made-up units: A grows by half, B leaves, C enters, D moves here from another country.
    rows = [
        (1, "A", "X", 2020, 10.0, 100.0, 1.0), (2, "A", "X", 2021, 10.0, 150.0, 1.0), (3, "B", "X", 2020, 9.0, 900.0, 1.0),
        (4, "C", "X", 2021, 8.0, 7000.0, 0.0), (5, "D", "Y", 2020, 1.0, 5.0, 1.0), (6, "D", "X", 2021, 1.0, 50.0, 1.0),
        (7, "A", "X", 2023, 10.0, 300.0, 1.0), (8, "A", "X", 2021, None, 1.0, 1.0), (9, "A", "X", 2021, -5.0, 1.0, 1.0),
    ]
    once = spark.createDataFrame(rows, AREAS)
    repeated = spark.createDataFrame([(2 * r[0] + k, *r[1:]) for r in rows for k in (0, 1)], AREAS)
    for areas in (once, repeated):
        got = {(r.country_code, r.year): r for r in country_reports.country_growth(areas).collect()}
        year = got["X", 2021]
        assert (year.areas, year.matched_areas, year.gdp_growth, year.population_growth) == (3, 1, 0.5, 0.0)
        assert year.gdp == 7200.0 and year.population_density == 19.0 / 2.0
        assert got["X", 2023].matched_areas == 0 and got["X", 2023].gdp_growth is None


def test_growth_needs_the_three_measures(spark):
    with pytest.raises(MissingColumnsError, match="area_code"):
        country_reports.country_growth(spark.createDataFrame([(1, "A")], "seq long, area_code string"))


def test_levels_add_up_and_missing_groups_are_no_subtotals(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    totals = defaultdict(lambda: [0, 0.0])
    rows = country_reports.living_conditions_report(spark, root).collect()
    for r in rows:
        totals[r.year, r.level][0] += r.areas
        totals[r.year, r.level][1] += r.population
    for year in {r.year for r in rows}:
        finest, region, whole = (totals[year, level] for level in ("income_group", "region", "year"))
        assert finest[0] == region[0] == whole[0] > 0
        assert finest[1] == pytest.approx(whole[1]) and region[1] == pytest.approx(whole[1])
    assert len({(r.level, r.year, r.region, r.income_group) for r in rows}) == len(rows)
    assert any(r.level == "region" and r.region is None for r in rows)


def test_inequality_in_buckets_of_any_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(fill, "MIN_BUCKET_ROWS", 50)
    root = os.path.join(data_dir, "sf0.001")
    got = country_reports.inequality(load_areas(spark, root), target_rows=20)
    assert compare(got, root, reference_sql("country_inequality_report")) == []


def test_inequality_of_known_shares(spark):
    # Made-up units: X is one rich tenth and nine poor ones, Y is equal, Z has one unit.
    rows = [(1, "A", "X", 2020, 10.0, 50.0), (2, "B", "X", 2020, 90.0, 50.0), (3, "C", "Y", 2020, 3.0, 9.0), (4, "D", "Y", 2020, 7.0, 21.0), (5, "E", "Z", 2020, 0.3, 0.7)]
    areas = spark.createDataFrame(rows, "seq long, area_code string, country_code string, year int, population double, gdp double")
    got = {r.country_code: (r.gini, r.top_tenth_share) for r in country_reports.inequality(areas).collect()}
    assert got["X"] == pytest.approx((0.4, 0.5)) and got["Y"] == pytest.approx((0, 0.1)) and got["Z"] == pytest.approx((0, 0.1))


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_peer_groups_are_close_and_features_scaled(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} table set")
    areas = load_areas(spark, root)
    rows = peers.peer_groups(areas).collect()
    x = np.array([[r[c] for c in peers.SCALED] for r in rows])
    group = np.array([r.peer_group for r in rows])
    assert len({r.area_code for r in rows}) == len(rows) and set(group) <= set(range(1, 9))
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1)
    labels = np.unique(group)
    centres = np.array([x[group == g].mean(axis=0) for g in labels])
    apart = np.linalg.norm(x[:, None] - centres, axis=2)
    own = apart[np.arange(len(x)), np.searchsorted(labels, group)]
    assert np.allclose(own, [r.peer_distance for r in rows])
    assert (apart.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert (own**2).sum() <= (x**2).sum() / 2

    twice = areas.unionByName(areas.withColumn("seq", F.col("seq") + 10**9))
    again = {r.area_code: [r[c] for c in peers.SCALED] for r in peers.scaled_features(twice).collect()}
    assert np.allclose([again[r.area_code] for r in rows], x)


def test_peer_groups_of_few_units(spark):
    schema = "seq long, area_code string, year int, population double, gdp double, surface_area double, life_expectancy double, unemployment_rate double"
    rows = [(1, "A", 2020, 1.0, 1.0, 1.0, None, 5.0), (2, "B", 2020, 1.0, 1.0, 1.0, None, None)]  # made-up units
    areas = spark.createDataFrame(rows, schema)
    assert all(r[c] == 0 for r in peers.peer_groups(areas).collect() for c in [*peers.SCALED, "peer_distance"])
    assert peers.peer_groups(areas.limit(0)).count() == 0


def test_totals_over_opposite_infinities_are_no_zero(spark):
    schema = "k int, gdp double, population double, gdp_per_capita double, population_density double"
    inf = float("inf")
    rows = [(1, inf, 1.0, 1.0, 1.0), (1, -inf, 2.0, 1.0, 1.0), (2, None, inf, 1.0, 1.0)]  # made-up values
    got = {r.k: (r.total_gdp, r.total_population) for r in country.summary(spark.createDataFrame(rows, schema), ["k"]).collect()}
    assert got == {1: (None, 3.0), 2: (0.0, inf)}
