"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare
from tessera.plans import country, country_reports, market, performance, quarantine, reference_sql, reference_sql_names, restatement, ticks, venues

QUERIES = {}
for module in (market, country, ticks, performance, quarantine, country_reports, restatement, venues):
    for name in reference_sql_names():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


def test_every_sql_has_a_query():
    assert sorted(QUERIES) == reference_sql_names()


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sf001(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    assert compare(QUERIES[name](spark, root), root, reference_sql(name)) == []


ODD_QUERIES = [
    "forward_fill_table_wide", "forward_fill_by_series", "backward_fill_leading", "daily_return",
    "market_indicators_job", "market_indicators_series_fill_job", "join_indicators",
    "market_validation_report", "duplicate_session_report", "market_latest_session_rows",
    "market_validation_by_index", "country_repair_job", "country_strict_validation_report",
    "country_summary_by_region", "gdp_per_capita_p99_by_year", "area_duplicate_rows",
    "area_year_conflicts", "tick_daily_bars", "tick_returns", "tick_forward_fill_price",
    "tick_validation_report", "index_monthly_performance", "index_return_correlation", "tick_bad_prints",
    "market_quarantine_job", "country_growth_job", "living_conditions_report", "market_breadth_report",
    "market_restatement_job", "country_inequality_report", "venue_price_comparison",
]
