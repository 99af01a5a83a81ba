"""Models on the feature tables: a storage regressor, a penalty sweep and a spill classifier.

Training uses rows dated before the split day and testing the rest, so test
rows never influence a fit. Fitted models are saved below the workspace's
models zone with MLlib's writers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.operators.evaluation import predict_linear, ridge_coefficients, roc_points, split_scores
from caudal.plans.features import REGIONAL_MEASURES, conformed_detail, conformed_regional, scale_regional
from caudal.sources.zones import materialize, workspace, zone_path

SPLIT_DAY = dt.date(2025, 1, 1)
TARGET = "VolumenUtilDiarioEnergia"
REGRESSION_FEATURES = [c for c in REGIONAL_MEASURES if c != TARGET] + ["Dia", "Mes", "Anio"]
SWEEP_PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0, 10.0]
TREE_DEPTHS = (0, 2, 4, 6, 8, 10)
SPILL_FEATURES = ["fill_ratio", "SST", "ANOM", "Mes"]


def with_split(df: DataFrame, day: dt.date = SPLIT_DAY) -> DataFrame:
    """Tag rows 'train' (Fecha before ``day``) or 'test'."""
    return df.withColumn("split", F.when(F.col("Fecha") < F.lit(day), "train").otherwise("test"))


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows where every listed column is non-null."""
    return df.dropna(subset=list(cols))


def fit_storage_regressor(regional: DataFrame, model_path: str | None = None):
    """Ordinary least squares (with intercept) of usable volume on the regional features,
    fitted on the train rows from the table's triangular factor, so collinear features
    (capacity and total volume) give the minimum-norm fit instead of a singular solve.

    Returns (coefficient table, scored rows with ``prediction`` and ``split``);
    the one-row coefficient table is the persisted model.
    """
    rows = materialize(with_split(complete_rows(regional, [TARGET, *REGRESSION_FEATURES])))
    coef = ridge_coefficients(rows.where(F.col("split") == "train"), REGRESSION_FEATURES, TARGET, [0.0])
    coef = coef.withColumn("features", F.array(*[F.lit(c) for c in REGRESSION_FEATURES]))
    if model_path:
        coef.write.mode("overwrite").parquet(model_path)
        coef = coef.sparkSession.read.parquet(model_path)
    scored = predict_linear(rows, REGRESSION_FEATURES, coef.drop("features"), [0.0]).drop("value")
    return coef, scored


def storage_volume_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test fit (rows, R^2, MASE) of the regional storage regressor; the model is saved."""
    path = zone_path(workspace(spark, source_dir), "models", "storage_volume_regression")
    _, scored = fit_storage_regressor(conformed_regional(spark, source_dir), path)
    return split_scores(scored, TARGET, "prediction", "split", ["train", "test"], "RegionHidrologica",
                        "Fecha").select("split", "rows", "r2", "mase")


def sweep_penalties(scaled_regional: DataFrame, penalties=SWEEP_PENALTIES) -> DataFrame:
    """Ridge fits on the train rows for each penalty; train and test R^2 and MASE per penalty."""
    rows = materialize(with_split(complete_rows(scaled_regional, [TARGET, *REGRESSION_FEATURES])))
    coef = ridge_coefficients(rows.where(F.col("split") == "train"), REGRESSION_FEATURES, TARGET, penalties)
    scored = predict_linear(rows, REGRESSION_FEATURES, coef, penalties)
    return split_scores(scored, TARGET, "prediction", "split", ["train", "test"], "RegionHidrologica", "Fecha",
                        by=["value"]).select("value", "split", "rows", "r2", "mase")


def regressor_parameter_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test R^2 and MASE of a ridge regressor for each penalty value."""
    return sweep_penalties(scale_regional(conformed_regional(spark, source_dir)))


def sweep_parameter(rows: DataFrame, estimator: Estimator, parameter: str, values: Sequence[float], features: Sequence[str],
                    target: str = TARGET, label: str | None = None) -> DataFrame:
    """Fit any MLlib regressor anew for each value of one of its parameters; train and test fit per value.

    ``rows`` has the features, the target, the split, and RegionHidrologica and Fecha, by which the naive error is
    ordered. They are prepared once and shared by all fits. Everything but ``parameter`` stays as the
    ``estimator`` has it; ``label`` names the parameter in the result.
    """
    data = materialize(VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows).select(
        "split", "RegionHidrologica", "Fecha", F.col(target).alias("_target"), "_features"))
    train, param = data.where("split = 'train'"), estimator.getParam(parameter)
    kind = type(estimator.getOrDefault(param)) if estimator.isDefined(param) else float
    given = {estimator.getParam(k): v for k, v in (
        ("featuresCol", "_features"), ("labelCol", "_target"), ("predictionCol", "prediction"))}
    scored = None
    for value in values:
        model = estimator.fit(train, given | {param: kind(value)})
        one = model.transform(data).drop("_features").withColumn("value", F.lit(float(value)))
        scored = one if scored is None else scored.unionAll(one)
    scores = split_scores(scored, "_target", "prediction", "split", ["train", "test"], "RegionHidrologica", "Fecha", by=["value"])
    return scores.select(F.lit(label or parameter).alias("parameter"), "value", "split", "rows", "r2", "mase")


def model_parameter_sweep(spark: SparkSession, source_dir: str, estimator: Estimator | None = None, parameter: str = "maxDepth",
                          values: Sequence[float] = TREE_DEPTHS, label: str | None = "depth") -> DataFrame:
    """Train and test fit of a regional storage model for each value of a parameter, by default a tree's depth."""
    rows = with_split(complete_rows(conformed_regional(spark, source_dir), [TARGET, *REGRESSION_FEATURES]))
    return sweep_parameter(rows, estimator or DecisionTreeRegressor(seed=1), parameter, values, REGRESSION_FEATURES,
                           label=label)


def spill_features(detail: DataFrame) -> DataFrame:
    """Label (spilled that day) and features (fill ratio, SST, ANOM, month) per detail row."""
    rows = complete_rows(detail, ["VertimientosEnergia", TARGET, "CapacidadUtilEnergia", "SST", "ANOM"])
    ratio = F.when(F.col("CapacidadUtilEnergia") != 0, F.col(TARGET) / F.col("CapacidadUtilEnergia"))
    rows = rows.withColumn("fill_ratio", ratio).where(F.col("fill_ratio").isNotNull())
    return with_split(rows.withColumn("label", (F.col("VertimientosEnergia") > 0).cast("double")))


def fit_spill_classifier(detail: DataFrame, model_path: str | None = None):
    """Logistic regression of spilling on the spill features (train rows); returns (model, test scores)."""
    rows = materialize(spill_features(detail))
    data = VectorAssembler(inputCols=SPILL_FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(
        data.where(F.col("split") == "train"))
    if model_path:
        model.write().overwrite().save(model_path)
    test = model.transform(data.where(F.col("split") == "test"))
    return model, test.withColumn("score", vector_to_array("probability")[1]).select("label", "score")


def spill_day_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test ROC points of a spill-day classifier; the model is saved."""
    path = zone_path(workspace(spark, source_dir), "models", "spill_day_classifier")
    _, scores = fit_spill_classifier(conformed_detail(spark, source_dir), path)
    points = roc_points(scores.withColumn("model_name", F.lit("spill_day_classifier")), "score", "label",
                        ["model_name"])
    return points.select("model_name", "threshold", "fpr", "tpr")
