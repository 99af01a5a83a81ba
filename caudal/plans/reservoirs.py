"""Per-reservoir jobs on current storage: forecasts, departures from earlier years and level checks.

The storage feed is partitioned by reservoir once, before it is reduced to current rows,
and into more partitions the more rows it has. So a task holds a bounded number of rows.
A reservoir has one current row per day: such a series is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from caudal.operators.joins import broadcast_checked
from caudal.operators.plane import plane_at, plane_moments
from caudal.plans.climate import DAILY_CLIMATE_SQL, daily_climate, monthly_climate
from caudal.plans.feeds import STORAGE_CURRENT_UPSERT_SQL, current_storage
from caudal.plans.sites import (DEFAULT_AS_OF, INGEST_SITE_SNAPSHOTS_SQL, RESOLVE_SITE_CODES_SQL, USABLE_PAGES_SQL,
                                resolve_site_codes, site_per_code, snapshot_as_of, usable_pages)
from caudal.sources.sinks import replace_partitions
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize, workspace, zone_path

VOLUME = "VolumenUtilDiarioEnergia"
CODE = "CodigoEmbalse"
BACKTEST_HORIZONS = (1, 7, 14)
ISSUE_HORIZONS = (1, 2, 3, 5, 7, 10, 14)
SPLIT_DAY = dt.date(2025, 1, 1)
ISSUE_DAY = dt.date(2026, 12, 31)
#: Rows of the storage feed that one task handles, on average.
TASK_ROWS = 250_000
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def current_by_reservoir(storage: DataFrame) -> DataFrame:
    """Current storage, partitioned by reservoir. Aggregates and windows by reservoir need no other shuffle."""
    tasks = max(storage.sparkSession.sparkContext.defaultParallelism, ceil(storage.count() / TASK_ROWS))
    return current_storage(storage.repartition(tasks, CODE))


def volumes_ahead(series: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """``series`` with the volume some days later as ``ahead<days>``, for each horizon (null if unknown).

    ``series`` has one row per reservoir and day with its usable volume, and the day's number as
    ``_day``. The later volume is looked up in a frame that holds exactly one day, so no join is needed.
    """
    by_day = Window.partitionBy(CODE).orderBy("_day")
    return series.withColumns({f"ahead{h}": F.max(VOLUME).over(by_day.rangeBetween(int(h), int(h))) for h in horizons})


def backtest_forecasts(series: DataFrame, horizons: Sequence[int] = BACKTEST_HORIZONS,
                       split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Test a forecast from present volume and climate anomaly against assuming no change, per reservoir and horizon.

    ``series`` has Fecha, CodigoEmbalse, the usable volume and ANOM, none of them null. Pairs whose
    later day lies before ``split_day`` fit the model, the others test it. ``mase`` is the
    mean error over the mean step between successive training days. Figures that
    cannot be had are null.
    """
    # All windows share one partitioning and one order, so the series is sorted once, before it grows by horizon.
    all_days = Window.partitionBy(CODE)
    step = F.abs(F.col(VOLUME) - F.lag(VOLUME).over(all_days.orderBy("_day")))
    rows = volumes_ahead(series.withColumn("_day", F.unix_date("Fecha")), horizons).withColumn("_step", step)

    def trains(h: int) -> Column:
        return F.date_add("Fecha", int(h)) < F.lit(split_day)

    rows = rows.withColumns({
        "_scale": F.avg(F.when(F.col("Fecha") < F.lit(split_day), F.col("_step"))).over(all_days),
        **{f"_model{h}": plane_moments(F.when(trains(h), F.col(f"ahead{h}")), F.col(VOLUME), F.col("ANOM"),
                                       lambda aggregate: aggregate.over(all_days)) for h in horizons}})
    pairs = rows.select(CODE, VOLUME, "_scale", F.inline(F.array(*[
        F.struct(F.lit(int(h)).alias("horizon_days"), F.col(f"ahead{h}").alias("ahead"), trains(h).alias("_trains"),
                 F.abs(F.col(f"ahead{h}") - plane_at(F.col(f"_model{h}"), F.col(VOLUME), F.col("ANOM"))).alias("_error"))
        for h in horizons]))).where("ahead IS NOT NULL")
    mae = F.avg(F.when(~F.col("_trains"), F.col("_error")))
    naive = F.avg(F.when(~F.col("_trains"), F.abs(F.col("ahead") - F.col(VOLUME))))
    return pairs.groupBy(CODE, "horizon_days").agg(
        F.count_if("_trains").alias("train_pairs"), F.count_if(~F.col("_trains")).alias("test_pairs"), mae.alias("mae"),
        naive.alias("naive_mae"), (mae / F.nullif(F.max("_scale"), F.lit(0.0))).alias("mase"))


def reservoir_forecast_backtest(spark: SparkSession, source_dir: str, horizons: Sequence[int] = BACKTEST_HORIZONS) -> DataFrame:
    """Error of a two-regressor volume forecast and of assuming no change, per reservoir and horizon."""
    climate = daily_climate(spark, source_dir).where("ANOM IS NOT NULL").select("Fecha", "ANOM")
    series = (current_by_reservoir(read_feed(spark, source_dir, "storage_daily")).where(F.col(VOLUME).isNotNull())
              .select("Fecha", CODE, VOLUME).join(F.broadcast(climate), "Fecha"))
    return backtest_forecasts(series, horizons)


def forecast_volumes(storage: DataFrame, monthly: DataFrame, issued_on: dt.date, horizons: Sequence[int]) -> DataFrame:
    """Each reservoir's usable volume for the days after ``issued_on``, from its volume and the climate anomaly that day.

    Every reservoir and horizon has a model of its own, fitted on days up to ``issued_on`` only. The
    anomaly of a day is that of the latest month begun. A forecast is null if its
    model has fewer than three days to learn from or dependent regressors.
    """
    day = F.lit(issued_on).cast("date")
    # One row per month: a window over the whole index is short.
    ends = F.coalesce(F.date_sub(F.lead("Date").over(Window.orderBy("Date")), 1), day)
    months = monthly.where(F.col("Date") <= day).withColumn("_end", ends)
    climate = months.select(F.explode(F.sequence("Date", "_end")).alias("Fecha"), "ANOM")
    series = (storage.where((F.col("Fecha") <= day) & F.col(VOLUME).isNotNull()).select("Fecha", CODE, VOLUME)
              .join(F.broadcast(climate), "Fecha", "left"))
    rows = volumes_ahead(series.withColumn("_day", F.unix_date("Fecha")), horizons)
    issued = F.col("Fecha") == day
    models = rows.groupBy(CODE).agg(
        F.max(F.when(issued, F.col(VOLUME))).alias("volume"), F.max(F.when(issued, F.col("ANOM"))).alias("anomaly"),
        *[plane_moments(F.col(f"ahead{h}"), F.col(VOLUME), F.col("ANOM")).alias(f"_model{h}") for h in horizons])
    forecasts = F.array(*[F.struct(F.lit(int(h)).alias("horizon_days"), plane_at(
        F.col(f"_model{h}"), F.col("volume"), F.col("anomaly")).alias("predicted_volume")) for h in horizons])
    return models.where("volume IS NOT NULL").select(CODE, F.inline(forecasts)).select(
        CODE, day.alias("issued_on"), F.date_add(day, F.col("horizon_days")).alias("Fecha"), "horizon_days",
        "predicted_volume")


def issue_reservoir_forecasts(spark: SparkSession, source_dir: str, issued_on: dt.date = ISSUE_DAY,
                              horizons: Sequence[int] = ISSUE_HORIZONS) -> DataFrame:
    """Forecast every reservoir's volume and store the forecasts, replacing earlier ones of the same issue day."""
    storage = current_by_reservoir(read_feed(spark, source_dir, "storage_daily"))
    forecasts = materialize(forecast_volumes(storage, monthly_climate(spark, source_dir), issued_on, horizons))
    path = zone_path(workspace(spark, source_dir), "results", "reservoir_forecasts")
    replace_partitions(forecasts.withColumn("issue", F.col("issued_on").cast("string")), path, ["issue"])
    return forecasts


def anomaly_scores(current: DataFrame) -> DataFrame:
    """Each day's usable volume, its normal (the mean of that calendar month in earlier years) and the difference.

    The normal grows year by year within one window per reservoir and calendar month; later
    years never enter it.
    """
    earlier = Window.partitionBy(CODE, F.month("Fecha")).orderBy(F.year("Fecha")).rangeBetween(Window.unboundedPreceding, -1)
    return (current.select("Fecha", CODE, VOLUME).withColumn("normal", F.avg(VOLUME).over(earlier))
            .withColumn("anomaly", F.col(VOLUME) - F.col("normal")))


def reservoir_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each reservoir's volume lies above or below earlier years' in the same calendar month."""
    return anomaly_scores(current_by_reservoir(read_feed(spark, source_dir, "storage_daily")))


def monthly_levels(responses: DataFrame) -> DataFrame:
    """The probabilistic levels of every site record: snapshot_date, elementId, reservoir, Mes, nep and npv.

    The first entry of each name counts; a missing entry or number gives null.
    """
    level = T.StructType([T.StructField("variableName", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in MONTHS]])
    record = T.StructType([T.StructField("elementId", T.LongType()), T.StructField("reservoir", T.StringType()),
                           T.StructField("latitude", T.DoubleType()),
                           T.StructField("probabilisticLevelList", T.ArrayType(level))])
    rows = usable_pages(responses).select("snapshot_date", F.inline(
        F.from_json(F.get_json_object("body", "$.data"), T.ArrayType(record)))).where("latitude IS NOT NULL")

    def named(name: str):
        return F.get(F.filter("probabilisticLevelList", lambda entry: entry["variableName"] == name), F.lit(0))

    rows = rows.select("snapshot_date", "elementId", "reservoir", named("NEP").alias("a"), named("NPV").alias("b"))
    months = F.array(*[F.struct(F.lit(i + 1).alias("Mes"), F.col("a")[m].alias("nep"), F.col("b")[m].alias("npv"))
                       for i, m in enumerate(MONTHS)])
    return rows.select("snapshot_date", "elementId", "reservoir", F.inline(months))


def level_status(current: DataFrame, levels: DataFrame) -> DataFrame:
    """Each day's fill beside its month's levels (CodigoEmbalse, Mes, nep, npv), and whether it lies outside them."""
    days = current.where(F.col(VOLUME).isNotNull() & (F.col("CapacidadUtilEnergia") > 0)).select(
        "Fecha", CODE, (F.col(VOLUME) / F.col("CapacidadUtilEnergia")).alias("fill"), F.month("Fecha").alias("Mes"))
    return days.join(broadcast_checked(levels), [CODE, "Mes"], "left").select(
        "Fecha", CODE, "fill", "nep", "npv", (F.col("fill") < F.col("nep")).alias("below_nep"),
        (F.col("fill") > F.col("npv")).alias("above_npv"))


def reservoir_level_status(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Days on which a reservoir's fill is below the NEP or above the NPV level of its master data."""
    sites = site_per_code(resolve_site_codes(spark, source_dir, as_of)).select(CODE, "elementId", "reservoir")
    levels = snapshot_as_of(monthly_levels(read_feed(spark, source_dir, "site_responses")), as_of)
    same = sites["elementId"].eqNullSafe(levels["elementId"]) & sites["reservoir"].eqNullSafe(levels["reservoir"])
    of_code = sites.join(levels, same).select(CODE, "Mes", "nep", "npv").dropDuplicates([CODE, "Mes"])
    return level_status(current_storage(read_feed(spark, source_dir, "storage_daily")), of_code)


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
RESERVOIR_FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT c.Fecha AS d, c.CodigoEmbalse, c.VolumenUtilDiarioEnergia AS y, k.ANOM AS a
           FROM ({STORAGE_CURRENT_UPSERT_SQL}) c JOIN ({DAILY_CLIMATE_SQL}) k ON c.Fecha = k.Fecha
           WHERE c.VolumenUtilDiarioEnergia IS NOT NULL AND k.ANOM IS NOT NULL),
p AS (SELECT s.CodigoEmbalse, h.h, s.y, s.a, t.y AS z, t.d < DATE '2025-01-01' AS train
      FROM s, (VALUES (1), (7), (14)) h(h), s t WHERE t.CodigoEmbalse = s.CodigoEmbalse AND t.d = s.d + h.h),
m AS (SELECT CodigoEmbalse, h, avg(y) AS my, avg(a) AS ma, avg(z) AS mz, var_pop(y) AS vy, var_pop(a) AS va,
             covar_pop(y, a) AS ya, covar_pop(y, z) AS yz, covar_pop(a, z) AS az FROM p WHERE train GROUP BY ALL),
f AS (SELECT *, (yz * va - az * ya) / (vy * va - ya * ya) AS b, (az * vy - yz * ya) / (vy * va - ya * ya) AS c
      FROM m WHERE vy * va - ya * ya > 1e-12 * vy * va),
n AS (SELECT CodigoEmbalse, avg(abs(y - before)) AS scale
      FROM (SELECT *, lag(y) OVER (PARTITION BY CodigoEmbalse ORDER BY d) AS before FROM s)
      WHERE d < DATE '2025-01-01' GROUP BY ALL),
e AS (SELECT p.CodigoEmbalse, p.h AS horizon_days, count(*) FILTER (train) AS train_pairs,
             count(*) FILTER (NOT train) AS test_pairs,
             avg(abs(z - (mz + b * (y - my) + c * (a - ma)))) FILTER (NOT train) AS mae,
             avg(abs(z - y)) FILTER (NOT train) AS naive_mae
      FROM p LEFT JOIN f ON p.CodigoEmbalse = f.CodigoEmbalse AND p.h = f.h GROUP BY ALL)
SELECT e.*, mae / nullif(scale, 0) AS mase FROM e LEFT JOIN n ON e.CodigoEmbalse = n.CodigoEmbalse
"""

RESERVOIR_ANOMALY_SCORES_SQL = f"""
WITH c AS ({STORAGE_CURRENT_UPSERT_SQL}),
n AS (SELECT a.CodigoEmbalse, a.y, a.m, avg(b.VolumenUtilDiarioEnergia) AS normal
      FROM (SELECT DISTINCT CodigoEmbalse, year(Fecha) AS y, month(Fecha) AS m FROM c) a
      JOIN c b ON b.CodigoEmbalse = a.CodigoEmbalse AND month(b.Fecha) = a.m AND year(b.Fecha) < a.y GROUP BY ALL)
SELECT c.Fecha, c.CodigoEmbalse, c.VolumenUtilDiarioEnergia, normal, c.VolumenUtilDiarioEnergia - normal AS anomaly
FROM c LEFT JOIN n ON n.CodigoEmbalse = c.CodigoEmbalse AND n.y = year(c.Fecha) AND n.m = month(c.Fecha)
"""

RESERVOIR_LEVEL_STATUS_SQL = f"""
WITH site AS (SELECT CodigoEmbalse, arg_min((elementId, reservoir),
                       (CASE WHEN match = 'name' THEN 0 ELSE 1 END, reservoir, elementId)) AS s
              FROM ({RESOLVE_SITE_CODES_SQL}) WHERE CodigoEmbalse IS NOT NULL GROUP BY ALL),
page AS (SELECT * FROM ({USABLE_PAGES_SQL}) WHERE snapshot_date = (
           SELECT max(snapshot_date) FROM ({INGEST_SITE_SNAPSHOTS_SQL}) WHERE snapshot_date <= DATE '2026-12-31')),
record AS (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r FROM page),
entry AS (SELECT DISTINCT CAST(r->>'elementId' AS BIGINT) AS elementId, r->>'reservoir' AS reservoir,
                 CAST(r->'probabilisticLevelList' AS JSON[]) AS l FROM record WHERE r->>'latitude' IS NOT NULL),
level AS (SELECT elementId, reservoir, list_filter(l, lambda x: x->>'variableName' = 'NEP')[1] AS nep,
                 list_filter(l, lambda x: x->>'variableName' = 'NPV')[1] AS npv FROM entry),
day AS (SELECT Fecha, CodigoEmbalse, VolumenUtilDiarioEnergia / CapacidadUtilEnergia AS fill,
               '$.' || lower(monthname(Fecha)) AS m
        FROM ({STORAGE_CURRENT_UPSERT_SQL}) WHERE VolumenUtilDiarioEnergia IS NOT NULL AND CapacidadUtilEnergia > 0),
found AS (SELECT day.*, CAST(json_extract_string(nep, m) AS DOUBLE) AS nep, CAST(json_extract_string(npv, m) AS DOUBLE) AS npv
          FROM day LEFT JOIN site USING (CodigoEmbalse)
          LEFT JOIN level ON level.elementId = site.s[1] AND level.reservoir = site.s[2])
SELECT Fecha, CodigoEmbalse, fill, nep, npv, fill < nep AS below_nep, fill > npv AS above_npv FROM found
"""
