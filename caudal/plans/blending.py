"""What was known when outside forecasts were issued, and one forecast blended from all models."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caudal.functions import nan_to_null
from caudal.operators.latest import first_by_key
from caudal.plans.climate import _CLASSIFIED_LINES_SQL, classify_lines
from caudal.plans.feeds import STORAGE_CURRENT_UPSERT_SQL, STORAGE_KEY, current_storage, storage_rows
from caudal.plans.forecasts import FORECAST_ERRORS_SQL, distinct_forecasts
from caudal.schemas import STORAGE_MEASURES
from caudal.sources.tables import read_feed
from caudal.workers import ship_package

CODE = "CodigoEmbalse"
TARGET = [CODE, "issued_on", "Fecha", "horizon_days"]


def blend_forecasts(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """One forecast per reservoir, issue and target day: the models' mean, weighted by their accuracy so far.

    A model weighs 1 over its mean squared error on target days before the issue, for the same
    reservoir and horizon. If a model has none yet, or was always exact, all weigh the same. Errors and
    issues of a model are put in the order of their days, so one running mean serves all issues.
    """
    observed = current.select("Fecha", CODE, F.col("VolumenUtilDiarioEnergia").alias("actual_volume"))
    rows = (distinct_forecasts(forecasts).withColumn("predicted_volume", nan_to_null("predicted_volume"))
            .where("predicted_volume IS NOT NULL").join(observed, ["Fecha", CODE], "left"))
    error = F.pow(F.col("predicted_volume") - F.col("actual_volume"), F.lit(2.0))
    events = F.array(F.struct(F.unix_date("issued_on").alias("day"), F.lit(None).cast("double").alias("squared")),
                     F.struct(F.unix_date("Fecha").alias("day"), error.alias("squared")))
    earlier = (Window.partitionBy(CODE, "horizon_days", "model_name").orderBy("day")
               .rangeBetween(Window.unboundedPreceding, -1))
    judged = (rows.select("*", F.posexplode(events).alias("kind", "event")).select("*", "event.day", "event.squared")
              .withColumn("mse", F.avg("squared").over(earlier)).where("kind = 0"))
    one = first_by_key(judged, [*TARGET, "model_name"], ["forecast_id"], ["predicted_volume", "actual_volume", "mse"])
    value, weight = F.col("predicted_volume"), 1 / F.col("mse")
    all_known = F.count_if(F.coalesce(F.col("mse"), F.lit(0.0)) == 0) == 0
    weighted = F.when(all_known, F.sum(F.when(F.col("mse") > 0, value * weight)) / F.sum(F.when(F.col("mse") > 0, weight)))
    # Rounding must not carry the mean past the forecasts it blends.
    blended = F.least(F.greatest(F.coalesce(weighted, F.avg(value)), F.min(value)), F.max(value))
    return one.groupBy(*TARGET).agg(F.count("*").cast("int").alias("models"), blended.alias("blended_volume"),
                                    F.max("actual_volume").alias("actual_volume"))


def _latest_known(rows: pd.DataFrame) -> pd.DataFrame:
    """For each issue day of one reservoir the latest day whose valid publication has a volume.

    A publication is valid from ``since`` until the next one of its day. Rows without a volume are issue days.
    """
    rows = rows.sort_values(["since", "is_issue"], kind="stable")
    known, out = [], []
    for r in rows.itertuples(index=False):
        if not r.is_issue:
            heapq.heappush(known, (-r.day, -r.since, r.until, r.volume, r.capacity))
            continue
        while known and known[0][2] <= r.since:
            heapq.heappop(known)
        if known:
            day, _, _, volume, capacity = known[0]
            out.append((r.CodigoEmbalse, r.since, -day, volume, capacity))
    return pd.DataFrame(out, columns=["CodigoEmbalse", "issue", "day", "known_volume", "known_capacity"])


def storage_as_known(storage: DataFrame, issues: DataFrame) -> DataFrame:
    """Per issue (CodigoEmbalse, issued_on) the latest volume and capacity published by then.

    A day counts with its latest publication up to the issue, and only if that has a volume. A reservoir's
    publications and issues are handled together; there are a few per day of the calendar.
    """
    ship_package(storage.sparkSession)
    never = F.lit(2 ** 31 - 1)
    # One version per reservoir, day and publication day.
    version = [*STORAGE_KEY, "FechaPublicacion"]
    values = F.max(F.struct(*[nan_to_null(c).alias(c) for c in STORAGE_MEASURES], "RegionHidrologica")).alias("v")
    versions = storage.where(storage_rows(storage)).groupBy(*version).agg(values)
    until = F.coalesce(F.unix_date(F.lead("FechaPublicacion").over(Window.partitionBy(*STORAGE_KEY).orderBy("FechaPublicacion"))), never)
    facts = versions.withColumn("until", until).where("v.VolumenUtilDiarioEnergia IS NOT NULL").select(
        CODE, F.greatest(F.unix_date("FechaPublicacion"), F.unix_date("Fecha")).alias("since"), "until",
        F.unix_date("Fecha").alias("day"), F.col("v.VolumenUtilDiarioEnergia").alias("volume"),
        F.col("v.CapacidadUtilEnergia").alias("capacity"), F.lit(False).alias("is_issue"))
    asked = issues.select(CODE, F.unix_date("issued_on").alias("since"), never.alias("until"), F.lit(0).alias("day"),
                          F.lit(0.0).alias("volume"), F.lit(0.0).alias("capacity"), F.lit(True).alias("is_issue"))
    found = facts.unionByName(asked).groupBy(CODE).applyInPandas(
        _latest_known, "CodigoEmbalse string, issue int, day int, known_volume double, known_capacity double")
    return found.select(CODE, F.date_from_unix_date("issue").alias("issued_on"), F.date_from_unix_date("day").alias("known_day"),
                        "known_volume", F.nanvl("known_capacity", F.lit(None).cast("double")).alias("known_capacity"))


def climate_as_known(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Per day (issued_on) the latest month begun by then, with its values as fetched by then.

    A line counts from the day it was fetched, but not before its month begins; a running
    maximum over these days finds the latest month and its latest line.
    """
    data = classify_lines(lines).where("_kind = 'data'")
    fact = F.struct("Date", "fetched_at", "file_name", "line_no", "SST", "ANOM")
    known = data.select(F.greatest(F.to_date("fetched_at"), F.col("Date")).alias("day"), fact.alias("line"))
    asked = days.select(F.col("issued_on").alias("day"), F.lit(None).cast(known.schema["line"].dataType).alias("line"))
    # The index has one line per month and file, the issues one row per day.
    latest = F.max("line").over(Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, 0))
    return (known.unionByName(asked).withColumn("latest", latest).where("line IS NULL").distinct()
            .select(F.col("day").alias("issued_on"), F.col("latest.Date").alias("climate_month"), "latest.SST", "latest.ANOM"))


def forecast_blend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outside models' forecasts blended into one by their accuracy so far."""
    return blend_forecasts(read_feed(spark, source_dir, "volume_forecasts"),
                           current_storage(read_feed(spark, source_dir, "storage_daily")))


def forecast_inputs_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every forecast target what had been published by the issue day, and the volume observed later."""
    storage = read_feed(spark, source_dir, "storage_daily")
    targets = read_feed(spark, source_dir, "volume_forecasts").select(CODE, "issued_on", "Fecha").distinct()
    observed = current_storage(storage).select("Fecha", CODE, F.col("VolumenUtilDiarioEnergia").alias("actual_volume"))
    known = storage_as_known(storage, targets.select(CODE, "issued_on").distinct())
    climate = climate_as_known(read_feed(spark, source_dir, "climate_lines"), targets.select("issued_on").distinct())
    return (targets.join(observed, ["Fecha", CODE], "left").join(known, [CODE, "issued_on"], "left")
            .join(F.broadcast(climate), "issued_on", "left")
            .select(CODE, "issued_on", "Fecha", F.datediff("Fecha", "issued_on").alias("horizon_days"), "known_day", "known_volume",
                    "known_capacity", "climate_month", "SST", "ANOM", "actual_volume"))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
FORECAST_BLEND_SQL = f"""
WITH e AS ({FORECAST_ERRORS_SQL}),
kept AS (SELECT * FROM volume_forecasts QUALIFY row_number() OVER (
           PARTITION BY run_id, CodigoEmbalse, Fecha, horizon_days ORDER BY forecast_id) = 1),
f AS (SELECT * FROM kept WHERE predicted_volume IS NOT NULL AND NOT isnan(predicted_volume) QUALIFY row_number() OVER (
        PARTITION BY CodigoEmbalse, issued_on, Fecha, horizon_days, model_name ORDER BY forecast_id) = 1),
w AS (SELECT f.forecast_id, avg(error * error) AS mse
      FROM f JOIN e ON e.CodigoEmbalse = f.CodigoEmbalse AND e.horizon_days = f.horizon_days AND e.model_name = f.model_name
                   AND e.Fecha < f.issued_on AND NOT isnan(error) GROUP BY ALL)
SELECT f.CodigoEmbalse, f.issued_on, f.Fecha, f.horizon_days, CAST(count(*) AS INTEGER) AS models,
       CASE WHEN count(nullif(mse, 0)) = count(*) THEN sum(predicted_volume / nullif(mse, 0)) / sum(1 / nullif(mse, 0))
            ELSE avg(predicted_volume) END AS blended_volume, max(c.VolumenUtilDiarioEnergia) AS actual_volume
FROM f LEFT JOIN w USING (forecast_id)
LEFT JOIN ({STORAGE_CURRENT_UPSERT_SQL}) c ON c.CodigoEmbalse = f.CodigoEmbalse AND c.Fecha = f.Fecha
GROUP BY ALL
"""

FORECAST_INPUTS_AS_KNOWN_SQL = f"""
{_CLASSIFIED_LINES_SQL.rstrip()},
target AS (SELECT DISTINCT CodigoEmbalse, issued_on, Fecha FROM volume_forecasts),
line AS (SELECT make_date(CAST(f[2] AS INTEGER), list_position(
                  ['DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND','NDJ'], f[1]), 1) AS m,
                CAST(f[3] AS DOUBLE) AS SST, CAST(f[4] AS DOUBLE) AS ANOM, fetched_at, file_name, line_no
         FROM k WHERE kind = 'data'),
clim AS (SELECT issued_on, m, SST, ANOM FROM (SELECT DISTINCT issued_on FROM target) JOIN line
           ON m <= issued_on AND CAST(fetched_at AS DATE) <= issued_on
         QUALIFY row_number() OVER (PARTITION BY issued_on ORDER BY m DESC, fetched_at DESC, file_name DESC, line_no DESC) = 1),
r AS (SELECT q.CodigoEmbalse, q.issued_on, s.Fecha, nullif(VolumenUtilDiarioEnergia, 'nan') AS v,
             nullif(CapacidadUtilEnergia, 'nan') AS c
      FROM (SELECT DISTINCT CodigoEmbalse, issued_on FROM target) q JOIN storage_daily s
        ON s.CodigoEmbalse = q.CodigoEmbalse AND s.FechaPublicacion <= q.issued_on AND s.Fecha <= q.issued_on
      WHERE strpos(s.CodigoEmbalse, 'AGREGADO') = 0
      QUALIFY row_number() OVER (PARTITION BY q.CodigoEmbalse, q.issued_on, s.Fecha ORDER BY FechaPublicacion DESC,
        v DESC NULLS LAST, c DESC NULLS LAST, nullif(VolumenTotalEnergia, 'nan') DESC NULLS LAST) = 1),
known AS (SELECT * FROM r WHERE v IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY CodigoEmbalse, issued_on ORDER BY Fecha DESC) = 1)
SELECT t.CodigoEmbalse, t.issued_on, t.Fecha, CAST(t.Fecha - t.issued_on AS INTEGER) AS horizon_days, known.Fecha AS known_day,
       v AS known_volume, c AS known_capacity, m AS climate_month, SST, ANOM, a.VolumenUtilDiarioEnergia AS actual_volume
FROM target t LEFT JOIN known ON known.CodigoEmbalse = t.CodigoEmbalse AND known.issued_on = t.issued_on
LEFT JOIN clim ON clim.issued_on = t.issued_on
LEFT JOIN ({STORAGE_CURRENT_UPSERT_SQL}) a ON a.CodigoEmbalse = t.CodigoEmbalse AND a.Fecha = t.Fecha
"""
