"""Plan checks: no row-at-a-time Python, windows over facts partitioned by series,
and narrow jobs read only the columns they use."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from caudal.plans import analysis, current, features, forecasts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [features.detail_features, features.regional_features, features.fill_inflow_gaps,
        analysis.detail_rolling_correlation, analysis.regional_correlation_matrix, forecasts.forecast_errors,
        current.storage_current_upsert]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_at_a_time_python(spark, sf_small, job):
    assert "BatchEvalPython" not in _plan(job(spark, sf_small))


@pytest.mark.parametrize("job,key", [(features.fill_inflow_gaps, "CodigoSerieHidrologica"),
                                     (analysis.detail_rolling_correlation, "CodigoEmbalse"),
                                     (analysis.regional_rolling_correlation, "RegionHidrologica")])
def test_series_windows_are_partitioned(spark, sf_small, job, key):
    windows = [line for line in _plan(job(spark, sf_small)).splitlines() if re.search(r"\bWindow \[", line)]
    fact_windows = [w for w in windows if "Fecha" in w and "windowspecdefinition" in w]
    assert fact_windows
    assert all(key in w.split("windowspecdefinition(", 1)[1] for w in fact_windows)


def test_text_profile_reads_only_its_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(analysis.category_frequencies(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    storage = [s for s in schemas if "CodigoEmbalse" in s and "RegionHidrologica" in s and "Fecha" in s]
    assert storage
    assert all("VolumenUtilDiarioEnergia" not in s and "FechaPublicacion" not in s for s in storage)


def test_checked_broadcast_respects_its_bound(spark):
    from caudal.operators.joins import broadcast_checked
    fact = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    joined = fact.join(broadcast_checked(small, max_rows=100), "k")
    assert "BroadcastHashJoin" in _plan(joined)
    assert joined.count() == 1000
    unchecked = broadcast_checked(small, max_rows=5)
    assert fact.join(unchecked, "k").count() == 1000


def test_keyed_spread_adds_no_exchange_before_the_grouping(spark):
    from caudal.operators.joins import spread_for_compute
    df = spark.range(100).withColumn("g", F.col("id") % 7)
    grouped = spread_for_compute(df, ["g"]).groupBy("g").count()
    assert _plan(grouped).count("Exchange hashpartitioning") == 1
    assert sorted(r["count"] for r in grouped.collect()) == sorted([15, 15, 14, 14, 14, 14, 14])
