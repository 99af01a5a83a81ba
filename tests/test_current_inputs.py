"""Jobs see the files as they are, read only what they need and treat odd inputs as stated."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.operators.features import min_max_scale, one_hot
from caudal.operators.tsqr import triangular_factor
from caudal.plans import analysis, features
from caudal.plans.features import build_regional
from caudal.plans.sites import response_failure


@pytest.mark.parametrize("job", [analysis.iqr_outliers_job, analysis.box_stats_job, features.detail_features])
def test_a_rerun_in_the_same_session_sees_replaced_files(spark, sf_small, scratch, job):
    live, fresh = f"{scratch}/live", f"{scratch}/fresh"
    for folder in (live, fresh):
        # Only the content is copied: the given tables may be read-only.
        os.mkdir(folder)
        for name in os.listdir(sf_small):
            shutil.copyfile(f"{sf_small}/{name}", f"{folder}/{name}")
    before = sorted(map(str, job(spark, live).collect()))
    half = spark.read.parquet(f"{sf_small}/storage_daily.parquet").where("pmod(hash(CodigoEmbalse), 2) = 0").toPandas()
    for folder in (live, fresh):
        half.to_parquet(f"{folder}/storage_daily.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(live)
    after = sorted(map(str, job(spark, live).collect()))
    assert after != before
    assert after == sorted(map(str, job(spark, fresh).collect()))


def test_the_regional_table_needs_no_site_tables(spark, sf_small, scratch):
    for name in ("storage_daily", "inflow_daily", "climate_lines"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert features.regional_features(spark, scratch).count() > 0


def test_equal_climate_values_stay_equal_for_many_reservoirs(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(5)]
    rows = [(d, "N", float(i), 1.0, 1.0, 0.0, 26.7, 0.1) for d in days for i in range(7)]
    storage = spark.createDataFrame(rows, "Fecha date, RegionHidrologica string, VolumenUtilDiarioEnergia double, "
                                          "CapacidadUtilEnergia double, VolumenTotalEnergia double, "
                                          "VertimientosEnergia double, SST double, ANOM double")
    inflows = spark.createDataFrame([], "Fecha date, CodigoSerieHidrologica string, RegionHidrologica string, "
                                        "AportesHidricosEnergia double, PromedioAcumuladoEnergia double, "
                                        "MediaHistoricaEnergia double")
    found = build_regional(storage, inflows).select("SST", "ANOM").distinct().collect()
    assert [tuple(r) for r in found] == [(26.7, 0.1)]


def test_more_than_a_thousand_levels_get_their_flags(spark):
    out = one_hot(spark.range(1001).select(F.col("id").cast("string").alias("r")), "r")
    assert len(out.columns) == 1002


def test_levels_differing_in_case_or_holding_dots_are_flagged_and_scaled(spark):
    levels = ["NORTE", "Norte", "S. Este"]
    flagged = one_hot(spark.createDataFrame([(r,) for r in levels], "r string"), "r")
    assert flagged.columns == ["r", "r_NORTE", "r_Norte_2", "r_S. Este"]
    rows = min_max_scale(flagged, flagged.columns[1:]).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {"NORTE": (1, 0, 0), "Norte": (0, 1, 0), "S. Este": (0, 0, 1)}


def test_only_one_strict_json_value_is_a_usable_body(spark):
    good = '{"header": {"code": 200}, "data": []}'
    bodies = [good, good.replace('"', "'"), good + " x", good + "," + good, good[:-1], "", None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, http_status int, body string")
    found = [r[0] for r in rows.orderBy("i").select(response_failure()).collect()]
    assert found == [None] + ["unparseable"] * 6


def test_partitions_are_factored_in_tasks_of_their_own(spark):
    x = np.random.default_rng(0).normal(size=(400, 3))
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double").repartition(8)
    factor = triangular_factor(df, ["a", "b", "c"])
    plan = factor._jdf.queryExecution().executedPlan().toString()
    combine, exchange, part = (plan.index(s) for s in ("combine", "Exchange", "per_partition"))
    assert combine < exchange < part
