"""Job runs: ungated outputs always, the final output only on a pass, retries."""

from __future__ import annotations

import os

import pytest

from tessera.plans import country, jobs, market

BARS = (
    "seq long, index_name string, trade_date string, open_px double, high_px double, "
    "low_px double, close_px double"
)


def _bars(spark, n=40, negative_at=None):
    rows = []
    for i in range(1, n + 1):
        low = -1.0 if i == negative_at else float(i)
        rows.append((i, "S", f"2024-01-{i:02d}" if i <= 31 else f"2024-02-{i - 31:02d}", float(i), float(i), low, float(i)))
    return spark.createDataFrame(rows, BARS)


def test_market_job_retries_once(spark, out_dir):
    calls = {"n": 0}
    real = market.clean_prices

    def flaky(bars, per_series=False):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("transient")
        return real(bars, per_series)

    market.clean_prices = flaky
    try:
        result = jobs.run_market_job(spark, _bars(spark), out_dir)
    finally:
        market.clean_prices = real
    assert result.passed and result.attempts == 2


AREAS = "seq long, country string, region string, population double, gdp double, surface_area double"


def test_country_job_stops_before_work_without_columns(spark, out_dir):
    df = spark.createDataFrame([(1, 1.0, 1.0)], "seq long, population double, gdp double")
    with pytest.raises(KeyError):
        jobs.run_country_job(spark, df, out_dir, retries=0)
    assert not os.path.exists(os.path.join(out_dir, "cleaned"))


def test_gate_releases_only_on_a_pass(spark):
    from tessera.operators.quality import gate, validation_report

    good = market.clean_prices(_bars(spark))
    checks = market.market_checks(good.columns)
    assert gate(good, validation_report(good, checks), checks).count() == 40
    bad = market.clean_prices(_bars(spark, negative_at=4))
    assert gate(bad, validation_report(bad, checks), checks).count() == 0
