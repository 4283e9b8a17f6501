"""Restated values and the stored indicators."""

from __future__ import annotations

from compare import compare
from tessera.plans import reference_sql
from tessera.plans.market import load_bars
from tessera.plans.restatement import both_versions, restated_values

COLUMNS = "seq long, index_name string, trade_date string, close_px double"


def test_series_cut_into_chunks_restate_alike(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = restated_values(both_versions(load_bars(spark, root), target_rows=200))
    assert compare(got, root, reference_sql("market_restatement_job")) == []
