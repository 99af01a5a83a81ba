"""Scoring of outside volume forecasts against observed storage.

Forecasts are re-emitted now and then under a new id; the copy with the
smallest id of each (run, reservoir, target day, horizon) is kept. Each
forecast pairs with the current observation of its reservoir and day.

Plan shape: the forecasts are hash-partitioned on (Fecha, CodigoEmbalse)
before the re-emission reduce, whose finer grouping keys that partitioning
already satisfies; the current storage reduce is partitioned on the same
keys, so the pairing join adds no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caudal.operators.evaluation import mase, regression_metrics, roc_points
from caudal.operators.joins import spread_by_rows
from caudal.operators.latest import first_by_key
from caudal.plans.feeds import current_storage
from caudal.sources.tables import read_feed

FORECAST_KEY = ["run_id", "CodigoEmbalse", "Fecha", "horizon_days"]
ERROR_COLUMNS = ["forecast_id", "run_id", "model_name", "CodigoEmbalse", "Fecha", "horizon_days",
                 "predicted_volume", "actual_volume", "error"]


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecasts without re-emitted copies: the smallest id per (run, reservoir, day, horizon)."""
    spread = spread_by_rows(forecasts, "Fecha", "CodigoEmbalse")
    return first_by_key(spread, FORECAST_KEY, ["forecast_id"])


def pair_forecasts(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Forecasts joined with the current observation of their (reservoir, day)."""
    observed = current.select("Fecha", "CodigoEmbalse", F.col("VolumenUtilDiarioEnergia").alias("actual_volume"),
                              "VertimientosEnergia")
    return distinct_forecasts(forecasts).join(observed, ["Fecha", "CodigoEmbalse"])


def forecast_error_rows(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """One row per kept forecast with an observation: prediction, actual and error."""
    paired = pair_forecasts(forecasts, current)
    return paired.withColumn("error", F.col("predicted_volume") - F.col("actual_volume")).select(*ERROR_COLUMNS)


def _errors(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_storage(read_feed(spark, source_dir, "storage_daily"))
    return forecast_error_rows(read_feed(spark, source_dir, "volume_forecasts"), current)


def forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every kept forecast paired with its observed usable stored energy and its error."""
    return _errors(spark, source_dir)


def forecast_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of each model at each horizon."""
    return regression_metrics(_errors(spark, source_dir), "actual_volume", "predicted_volume",
                              ["model_name", "horizon_days"])


def forecast_scaled_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """MASE per model, horizon and reservoir, scaled by the observed series' own naive error."""
    return mase(_errors(spark, source_dir), "actual_volume", "predicted_volume", ["Fecha", "forecast_id"],
                ["model_name", "horizon_days", "CodigoEmbalse"])


def forecast_accuracy_by_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and horizon: error metrics, mean reservoir MASE and the model's rank by MAE."""
    errors = _errors(spark, source_dir)
    metrics = regression_metrics(errors, "actual_volume", "predicted_volume", ["model_name", "horizon_days"])
    scaled = mase(errors, "actual_volume", "predicted_volume", ["Fecha", "forecast_id"],
                  ["model_name", "horizon_days", "CodigoEmbalse"])
    # The reservoir values are already rounded to 5 places, so their mean often
    # ends exactly on a half; a decimal mean makes the half-even rounding exact
    # instead of depending on the order of a floating-point sum.
    exact_mean = F.avg(F.col("mase").cast("decimal(38,5)"))
    mean_mase = scaled.groupBy("model_name", "horizon_days").agg(
        F.bround(exact_mean, 5).cast("double").alias("mean_mase"))
    w = Window.partitionBy("horizon_days").orderBy("mae", "model_name")
    joined = metrics.join(mean_mase, ["model_name", "horizon_days"], "left")
    return joined.select("model_name", "horizon_days", "n", "mae", "rmse", "r2", "mean_mase",
                         F.row_number().over(w).cast("int").alias("rank"))


def spill_roc_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points per model of the forecast spill probability against observed spills."""
    current = current_storage(read_feed(spark, source_dir, "storage_daily"))
    paired = pair_forecasts(read_feed(spark, source_dir, "volume_forecasts"), current)
    labelled = paired.where(F.col("VertimientosEnergia").isNotNull()).withColumn(
        "_spilled", F.col("VertimientosEnergia") > 0)
    return roc_points(labelled, "spill_probability", "_spilled", ["model_name"])


# Reference statements in DuckDB SQL over the landed tables, used by the tests.

def _reference_sql() -> dict[str, str]:
    from caudal.plans.feeds import STORAGE_CURRENT_UPSERT_SQL
    pairs = (f"WITH cur AS ({STORAGE_CURRENT_UPSERT_SQL}), "
             "f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
             "PARTITION BY run_id, CodigoEmbalse, Fecha, horizon_days ORDER BY forecast_id) AS rn "
             "FROM volume_forecasts) WHERE rn = 1), "
             "p AS (SELECT f.*, c.VolumenUtilDiarioEnergia AS actual_volume, c.VertimientosEnergia "
             "FROM f JOIN cur c ON f.CodigoEmbalse = c.CodigoEmbalse AND f.Fecha = c.Fecha), "
             "e AS (SELECT forecast_id, run_id, model_name, CodigoEmbalse, Fecha, horizon_days, predicted_volume, "
             "actual_volume, predicted_volume - actual_volume AS error FROM p)\n")
    metrics = ("m AS (SELECT model_name, horizon_days, count(*) AS n, "
               "round_even(avg(abs(actual_volume - predicted_volume)), 5) AS mae, "
               "round_even(sqrt(avg(pow(actual_volume - predicted_volume, 2))), 5) AS rmse, "
               "round_even(CASE WHEN var_pop(actual_volume) > 0 THEN 1 - sum(pow(actual_volume - predicted_volume, 2)) "
               "/ (var_pop(actual_volume) * count(*)) WHEN sum(pow(actual_volume - predicted_volume, 2)) = 0 THEN 1.0 "
               "ELSE 0.0 END, 5) AS r2 FROM e WHERE actual_volume IS NOT NULL AND predicted_volume IS NOT NULL "
               "GROUP BY 1, 2)")
    scaled = ("s AS (SELECT model_name, horizon_days, CodigoEmbalse, count(*) AS n, "
              "round_even(CASE WHEN count(*) >= 2 THEN avg(abs(actual_volume - predicted_volume)) / "
              "greatest(avg(step), 2.220446049250313e-16) END, 5) AS mase FROM (SELECT *, abs(actual_volume - "
              "lag(actual_volume) OVER (PARTITION BY model_name, horizon_days, CodigoEmbalse ORDER BY Fecha, "
              "forecast_id)) AS step FROM e WHERE actual_volume IS NOT NULL AND predicted_volume IS NOT NULL) "
              "GROUP BY 1, 2, 3)")
    roc = ("l AS (SELECT model_name, spill_probability AS s, VertimientosEnergia > 0 AS y FROM p "
           "WHERE spill_probability IS NOT NULL AND VertimientosEnergia IS NOT NULL), "
           "c AS (SELECT model_name, s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg "
           "FROM l GROUP BY 1, 2), "
           "k AS (SELECT model_name, s, sum(pos) OVER (PARTITION BY model_name ORDER BY s DESC) AS tp, "
           "sum(neg) OVER (PARTITION BY model_name ORDER BY s DESC) AS fp, "
           "sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N FROM c) "
           "SELECT model_name, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM k "
           "WHERE P > 0 AND N > 0 GROUP BY model_name "
           "UNION ALL SELECT model_name, s, fp / N, tp / P FROM k WHERE P > 0 AND N > 0")
    return {
        "forecast_errors": pairs + "SELECT * FROM e",
        "forecast_regression_metrics": pairs + ", " + metrics + " SELECT * FROM m",
        "forecast_scaled_error": pairs + ", " + scaled + " SELECT * FROM s",
        "forecast_accuracy_by_horizon": pairs + ", " + metrics + ", " + scaled + (
            " SELECT m.model_name, m.horizon_days, m.n, m.mae, m.rmse, m.r2, "
            "round_even(avg(CAST(s.mase AS DECIMAL(18, 5))), 5) AS mean_mase, CAST(row_number() OVER (PARTITION BY m.horizon_days "
            "ORDER BY m.mae, m.model_name) AS INTEGER) AS rank FROM m LEFT JOIN s ON m.model_name = s.model_name "
            "AND m.horizon_days = s.horizon_days GROUP BY m.model_name, m.horizon_days, m.n, m.mae, m.rmse, m.r2"),
        "spill_roc_points": pairs + ", " + roc,
    }


_SQL = _reference_sql()
FORECAST_ERRORS_SQL = _SQL["forecast_errors"]
FORECAST_REGRESSION_METRICS_SQL = _SQL["forecast_regression_metrics"]
FORECAST_SCALED_ERROR_SQL = _SQL["forecast_scaled_error"]
FORECAST_ACCURACY_BY_HORIZON_SQL = _SQL["forecast_accuracy_by_horizon"]
SPILL_ROC_POINTS_SQL = _SQL["spill_roc_points"]
