"""Published feature tables for modelling: monthly per region, and training, validation and test sets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caudal.operators.features import min_max_bounds, min_max_scale
from caudal.plans.climate import INGEST_CLIMATE_INDEX_SQL, monthly_climate
from caudal.plans.features import (DETAIL_COLUMNS, DETAIL_FEATURES_SQL, DETAIL_SCALED, FILL_INFLOW_GAPS_SQL, conformed_detail,
                                   fill_inflow_series)
from caudal.plans.feeds import STORAGE_CURRENT_UPSERT_SQL, current_inflows, current_storage
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.sinks import overwrite, read_back
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize, workspace, zone_path

REGION = "RegionHidrologica"
AGGREGATES = {"mean": F.avg, "max": F.max, "min": F.min, "sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0))}
#: How the values of a month and region become one, per measure.
MONTHLY = {**dict.fromkeys([*STORAGE_MEASURES, *INFLOW_MEASURES], "mean"),
           "VertimientosEnergia": "sum", "AportesHidricosEnergia": "sum"}
SPLITS = ("train", "validation", "test")
VALIDATION_START, TEST_START = dt.date(2024, 1, 1), dt.date(2025, 1, 1)


def monthly_by_region(storage: DataFrame, inflows: DataFrame, monthly: DataFrame,
                      aggregations: Mapping[str, str] | None = None) -> DataFrame:
    """One row per month and region with storage rows, at the climate index's own grain.

    ``aggregations`` chooses 'mean', 'max', 'min' or 'sum' for single measures; the others keep their
    default in :data:`MONTHLY`. Without values a sum is 0 and the rest null; without inflow rows all inflow
    measures are null. Months that the index lacks are left out.
    """
    chosen = MONTHLY | dict(aggregations or {})
    if unknown := set(chosen) - set(MONTHLY):
        raise ValueError(f"no such measures: {sorted(unknown)}")

    def reduced(facts: DataFrame, measures) -> DataFrame:
        return (facts.where(F.col(REGION).isNotNull()).groupBy(F.trunc("Fecha", "month").alias("month"), REGION)
                .agg(*[AGGREGATES[chosen[c]](c).alias(c) for c in measures]))

    climate = monthly.select(F.trunc("Date", "month").alias("month"), "SST", "ANOM")
    joined = (reduced(storage, STORAGE_MEASURES).join(F.broadcast(climate), "month")
              .join(reduced(inflows, INFLOW_MEASURES), ["month", REGION], "left"))
    return joined.select(F.col("month").alias("Fecha"), REGION, *STORAGE_MEASURES, "SST", "ANOM", *INFLOW_MEASURES,
                         F.month("month").alias("Mes"), F.year("month").alias("Anio"))


def energy_balance(storage: DataFrame, inflows: DataFrame) -> DataFrame:
    """Energy that each region's reservoirs released per month: inflow less spills and the growth of storage.

    Each known volume counts its difference from the same reservoir's one before, however long ago and in whatever
    region, so the differences of a reservoir add up to its whole change. Rows without a region are left out.
    """
    before = F.last("VolumenUtilDiarioEnergia", ignorenulls=True).over(
        Window.partitionBy("CodigoEmbalse").orderBy("Fecha").rowsBetween(Window.unboundedPreceding, -1))
    month = F.trunc("Fecha", "month").alias("month")
    held = (storage.where(F.col(REGION).isNotNull()).withColumn("_grown", F.col("VolumenUtilDiarioEnergia") - before)
            .groupBy(month, REGION).agg(F.coalesce(F.sum("VertimientosEnergia"), F.lit(0.0)).alias("spills"),
                                        F.sum("_grown").alias("storage_change")))
    came = inflows.where(F.col(REGION).isNotNull()).groupBy(month, REGION).agg(F.sum("AportesHidricosEnergia").alias("inflow"))
    return held.join(came, ["month", REGION], "left").select(
        F.col("month").alias("Fecha"), REGION, "inflow", "spills", "storage_change",
        (F.col("inflow") - F.col("spills") - F.col("storage_change")).alias("released"))


def regional_energy_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inflow, spills, change in storage and released energy per region and month."""
    return energy_balance(current_storage(read_feed(spark, source_dir, "storage_daily")),
                          fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily"))))


def regional_monthly_features(spark: SparkSession, source_dir: str, aggregations: Mapping[str, str] | None = None) -> DataFrame:
    """Write the monthly regional table, replacing its earlier version, and return it."""
    table = monthly_by_region(current_storage(read_feed(spark, source_dir, "storage_daily")),
                              fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily"))),
                              monthly_climate(spark, source_dir), aggregations)
    return read_back(spark, overwrite(table, zone_path(workspace(spark, source_dir), "results", "regional_monthly")))


def split_and_scale(detail: DataFrame, validation_start: dt.date = VALIDATION_START,
                    test_start: dt.date = TEST_START) -> tuple[DataFrame, dict]:
    """``detail`` with its split, scaled by the bounds of the training rows, and those bounds.

    Only training rows set the bounds, so other rows may fall outside 0 to 1 and never change a
    training row. A column without a training value becomes null.
    """
    split = (F.when(F.col("Fecha") < F.lit(validation_start), "train")
             .when(F.col("Fecha") < F.lit(test_start), "validation").otherwise("test"))
    rows = detail.withColumn("split", split)
    bounds = min_max_bounds(rows.where("split = 'train'"), DETAIL_SCALED)
    return min_max_scale(rows, DETAIL_SCALED, bounds), bounds


def model_data_splits(spark: SparkSession, source_dir: str, validation_start: dt.date = VALIDATION_START,
                      test_start: dt.date = TEST_START) -> DataFrame:
    """Write the training, validation and test sets and their scaling bounds as tables; return all three sets."""
    base = workspace(spark, source_dir)
    scaled, bounds = split_and_scale(materialize(conformed_detail(spark, source_dir)), validation_start, test_start)
    rows = [(c, *bounds[c]) for c in DETAIL_SCALED]
    overwrite(spark.createDataFrame(rows, "column string, low double, high double"), zone_path(base, "results", "model_scaling"))
    sets = [read_back(spark, overwrite(scaled.where(F.col("split") == name), zone_path(base, "results", f"model_{name}")))
            for name in SPLITS]
    return sets[0].unionByName(sets[1]).unionByName(sets[2])


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _monthly_sql(measures) -> str:
    return ", ".join(f"coalesce(sum({c}), 0) AS {c}" if MONTHLY[c] == "sum" else f"avg({c}) AS {c}" for c in measures)


REGIONAL_MONTHLY_FEATURES_SQL = f"""
WITH s AS (SELECT date_trunc('month', Fecha) AS m, RegionHidrologica AS r, {_monthly_sql(STORAGE_MEASURES)}
           FROM ({STORAGE_CURRENT_UPSERT_SQL}) WHERE RegionHidrologica IS NOT NULL GROUP BY 1, 2),
i AS (SELECT date_trunc('month', Fecha) AS m, RegionHidrologica AS r, {_monthly_sql(INFLOW_MEASURES)}
      FROM ({FILL_INFLOW_GAPS_SQL}) WHERE RegionHidrologica IS NOT NULL GROUP BY 1, 2)
SELECT CAST(s.m AS DATE) AS Fecha, s.r AS RegionHidrologica, {', '.join(STORAGE_MEASURES)}, SST, ANOM,
       {', '.join(INFLOW_MEASURES)}, CAST(month(s.m) AS INTEGER) AS Mes, CAST(year(s.m) AS INTEGER) AS Anio
FROM s JOIN ({INGEST_CLIMATE_INDEX_SQL}) c ON c.Date = s.m LEFT JOIN i ON i.m = s.m AND i.r = s.r
"""


def _trained(column: str) -> str:
    low, high = (f"{f}({column}) FILTER (split = 'train') OVER ()" for f in ("min", "max"))
    return f"({column} - {low}) / CASE WHEN {high} = {low} THEN 1 ELSE {high} - {low} END AS {column}"


MODEL_DATA_SPLITS_SQL = f"""
WITH d AS (SELECT *, CASE WHEN Fecha < DATE '2024-01-01' THEN 'train' WHEN Fecha < DATE '2025-01-01' THEN 'validation'
                          ELSE 'test' END AS split FROM ({DETAIL_FEATURES_SQL}))
SELECT {', '.join(_trained(c) if c in DETAIL_SCALED else c for c in DETAIL_COLUMNS)}, split FROM d
"""

REGIONAL_ENERGY_BALANCE_SQL = f"""
WITH s AS (SELECT * FROM ({STORAGE_CURRENT_UPSERT_SQL}) WHERE RegionHidrologica IS NOT NULL),
d AS (SELECT Fecha, CodigoEmbalse, VolumenUtilDiarioEnergia - lag(VolumenUtilDiarioEnergia) OVER (
               PARTITION BY CodigoEmbalse ORDER BY Fecha) AS grown FROM s WHERE VolumenUtilDiarioEnergia IS NOT NULL),
h AS (SELECT date_trunc('month', s.Fecha) AS m, RegionHidrologica AS r, coalesce(sum(VertimientosEnergia), 0) AS spills,
             sum(grown) AS storage_change FROM s LEFT JOIN d USING (Fecha, CodigoEmbalse) GROUP BY ALL),
i AS (SELECT date_trunc('month', Fecha) AS m, RegionHidrologica AS r, sum(AportesHidricosEnergia) AS inflow
      FROM ({FILL_INFLOW_GAPS_SQL}) GROUP BY ALL)
SELECT CAST(h.m AS DATE) AS Fecha, h.r AS RegionHidrologica, inflow, spills, storage_change,
       inflow - spills - storage_change AS released
FROM h LEFT JOIN i ON i.m = h.m AND i.r = h.r
"""
