"""Forecast scoring, decompositions and publishing jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from caudal.plans import analysis, forecasts, publish
from tests.compare import assert_same_rows

CASES = [
    (forecasts.forecast_errors, forecasts.FORECAST_ERRORS_SQL),
    (forecasts.forecast_regression_metrics, forecasts.FORECAST_REGRESSION_METRICS_SQL),
    (forecasts.forecast_scaled_error, forecasts.FORECAST_SCALED_ERROR_SQL),
    (forecasts.forecast_accuracy_by_horizon, forecasts.FORECAST_ACCURACY_BY_HORIZON_SQL),
    (forecasts.spill_roc_points, forecasts.SPILL_ROC_POINTS_SQL),
    (analysis.climate_decomposition, analysis.CLIMATE_DECOMPOSITION_SQL),
    (analysis.storage_monthly_decomposition, analysis.STORAGE_MONTHLY_DECOMPOSITION_SQL),
    (analysis.inflow_monthly_decomposition, analysis.INFLOW_MONTHLY_DECOMPOSITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_publishing_reports(spark, sf_small, scratch):
    assert_same_rows(publish.refresh_market_feeds(spark, sf_small, scratch), sf_small, publish.MARKET_FEEDS_REFRESH_SQL)
    assert_same_rows(publish.build_result_tables(spark, sf_small, scratch), sf_small, publish.BUILD_RESULT_TABLES_SQL)
    written = spark.read.parquet(f"{scratch}/results/regional")
    assert [c for c in written.columns if c.startswith("RegionHidrologica_")]
