"""Analysis jobs against DuckDB statements of the same queries."""

from __future__ import annotations

import pytest

from caudal.plans import analysis as a
from tests.compare import assert_same_rows

CASES = [
    (a.profile_feeds_numeric, a.PROFILE_FEEDS_NUMERIC_SQL),
    (a.profile_feeds_categorical, a.PROFILE_FEEDS_CATEGORICAL_SQL),
    (a.category_frequencies, a.CATEGORY_FREQUENCIES_SQL),
    (a.column_null_profile, a.COLUMN_NULL_PROFILE_SQL),
    (a.feed_head_rows, a.FEED_HEAD_ROWS_SQL),
    (a.monthly_storage_summary, a.MONTHLY_STORAGE_SUMMARY_SQL),
    (a.monthly_inflow_summary, a.MONTHLY_INFLOW_SUMMARY_SQL),
    (a.reservoir_monthly_summary, a.RESERVOIR_MONTHLY_SUMMARY_SQL),
    (a.iqr_outliers_job, a.IQR_OUTLIERS_SQL),
    (a.reservoir_iqr_outliers, a.RESERVOIR_IQR_OUTLIERS_SQL),
    (a.box_stats_job, a.BOX_STATS_SQL),
    (a.regional_correlation_matrix, a.REGIONAL_CORRELATION_MATRIX_SQL),
    (a.detail_correlation_matrix, a.DETAIL_CORRELATION_MATRIX_SQL),
    (a.tidy_feature_correlations, a.TIDY_FEATURE_CORRELATIONS_SQL),
    (a.mean_centered_climate, a.MEAN_CENTERED_CLIMATE_SQL),
    (a.regional_rolling_correlation, a.REGIONAL_ROLLING_CORRELATION_SQL),
    (a.detail_rolling_correlation, a.DETAIL_ROLLING_CORRELATION_SQL),
    (a.pair_density_job, a.PAIR_DENSITY_SQL),
    (a.kernel_density_job, a.KERNEL_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)
