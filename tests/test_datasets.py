"""Monthly tables, model data sets and parameter sweeps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from caudal.plans import datasets, models, reservoirs
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (datasets.regional_monthly_features, datasets.REGIONAL_MONTHLY_FEATURES_SQL),
    (datasets.model_data_splits, datasets.MODEL_DATA_SPLITS_SQL),
    (reservoirs.reservoir_forecast_backtest, reservoirs.RESERVOIR_FORECAST_BACKTEST_SQL),
    (reservoirs.reservoir_anomaly_scores, reservoirs.RESERVOIR_ANOMALY_SCORES_SQL),
    (reservoirs.reservoir_level_status, reservoirs.RESERVOIR_LEVEL_STATUS_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_each_measure_takes_its_chosen_aggregation(spark):
    day = dt.date(2024, 2, 3)
    storage = spark.createDataFrame([(day, "N", 1.0, 1.0, 1.0, None), (day, "N", 4.0, 5.0, None, None), (day, None, 9.0, 9.0, 9.0, 9.0)],
                                    "Fecha date, RegionHidrologica string, " + ", ".join(f"{c} double" for c in STORAGE_MEASURES))
    inflows = spark.createDataFrame([], "Fecha date, RegionHidrologica string, " + ", ".join(f"{c} double" for c in INFLOW_MEASURES))
    monthly = spark.createDataFrame([(dt.date(2024, 2, 1), 26.0, 0.1)], "Date date, SST double, ANOM double")

    def row(**chosen):
        return tuple(datasets.monthly_by_region(storage, inflows, monthly, chosen).first())

    assert row() == (dt.date(2024, 2, 1), "N", 2.5, 3.0, 1.0, 0.0, 26.0, 0.1, None, None, None, 2, 2024)
    assert row(VolumenUtilDiarioEnergia="max", CapacidadUtilEnergia="min", VertimientosEnergia="mean")[2:6] == (4.0, 1.0, 1.0, None)
    with pytest.raises(ValueError, match="no such measures"):
        row(Volumen="max")


def test_test_rows_leave_training_rows_as_they_were(spark, sf_small):
    detail = datasets.conformed_detail(spark, sf_small)
    late = F.col("Fecha") >= F.lit(datasets.VALIDATION_START)
    changed = detail.withColumns({c: F.when(late, F.col(c) * 50 + 7).otherwise(F.col(c)) for c in ("SST", "VolumenUtilDiarioEnergia")})
    (one, bounds), (other, same_bounds) = datasets.split_and_scale(detail), datasets.split_and_scale(changed)
    assert bounds == same_bounds
    one, other = one.where("split = 'train'"), other.where("split = 'train'")
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_any_regressor_can_be_swept_by_any_parameter(spark):
    start = dt.date(2024, 6, 1)
    rows = [(start + dt.timedelta(n), "N", float(n % 17), float(n % 5), float((n % 17 > 8) * 10 + n % 5)) for n in range(400)]
    df = models.with_split(spark.createDataFrame(rows, "Fecha date, RegionHidrologica string, a double, b double, y double"))
    trees = models.sweep_parameter(df, DecisionTreeRegressor(), "maxDepth", [0, 1, 5], ["a", "b"], "y", "depth").collect()
    train = {r.value: r.r2 for r in trees if r.split == "train"}
    assert train[0.0] == 0 and train[0.0] < train[1.0] < train[5.0]
    assert {r.parameter for r in trees} == {"depth"} and len(trees) == 6
    lines = models.sweep_parameter(df, LinearRegression(), "regParam", [0.0, 100.0], ["a", "b"], "y").collect()
    assert {(r.parameter, r.value, r.split) for r in lines} == {("regParam", v, s) for v in (0.0, 100.0) for s in ("train", "test")}
