"""Model-ready feature tables per reservoir (detail) and per region (regional).

Inputs are always conformed first: current (latest-publication) facts,
names normalised for the site join, climate made daily and inflow gaps filled.

Plan shape: the daily climate (one row per day of the index span, a calendar
bound) is broadcast outright, and the one-site-per-code coordinates are
broadcast behind a row-count check, so the storage fact is never shuffled
for these joins. The regional table aggregates both facts on (Fecha, region) with
partial aggregation before the shuffle, then fills per region; a hot region
only makes a larger group of one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.functions import calendar_columns
from caudal.operators.features import column, min_max_scale, one_hot
from caudal.operators.fill import backward_fill, fill_gaps, forward_fill
from caudal.operators.joins import broadcast_checked
from caudal.plans.climate import daily_climate
from caudal.plans.feeds import current_inflows, current_storage
from caudal.plans.sites import resolve_site_codes, site_per_code
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize

DETAIL_COLUMNS = ["Fecha", "CodigoEmbalse", *STORAGE_MEASURES, "RegionHidrologica", "SST", "ANOM",
                  "latitude", "longitude", "Dia", "Mes", "Anio"]
DETAIL_SCALED = [*STORAGE_MEASURES, "SST", "ANOM"]
REGIONAL_MEASURES = [*STORAGE_MEASURES, "SST", "ANOM", *INFLOW_MEASURES]
REGIONAL_COLUMNS = ["Fecha", "RegionHidrologica", *REGIONAL_MEASURES, "Dia", "Mes", "Anio"]
CALENDAR = ["Dia", "Mes", "Anio"]
REGION_PREFIX = "RegionHidrologica"


def fill_inflow_series(current: DataFrame) -> DataFrame:
    """Per river series in Fecha order: month-to-date mean from the previous value,
    long-run mean from the next. Values never cross series."""
    return fill_gaps(current, ["PromedioAcumuladoEnergia"], ["MediaHistoricaEnergia"],
                     ["Fecha"], ["CodigoSerieHidrologica"]).select(
        "Fecha", "CodigoSerieHidrologica", "RegionHidrologica", *INFLOW_MEASURES)


def build_detail(current: DataFrame, climate_daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Current storage with that day's climate, the site's coordinates and calendar parts.

    Days outside the climate index are dropped (inner join). ``sites`` holds
    at most one row per code (see ``site_per_code``); a code without a site
    keeps null coordinates.
    """
    # The daily index has one row per day of its span (a calendar bound) and
    # the site table one row per reservoir code; both are broadcast so the
    # storage fact is never shuffled for these joins.
    facts = current.join(F.broadcast(climate_daily), "Fecha").join(broadcast_checked(sites), "CodigoEmbalse", "left")
    return facts.select("Fecha", "CodigoEmbalse", *STORAGE_MEASURES, "RegionHidrologica", "SST", "ANOM",
                        "latitude", "longitude", *calendar_columns("Fecha"))


def build_regional(storage: DataFrame, filled_inflows: DataFrame) -> DataFrame:
    """Per (Fecha, region): aggregated storage with the day's climate, left-joined inflows, filled.

    ``storage`` holds current storage with that day's SST and ANOM.

    Storage: mean usable volume and capacity, max total volume, sum of spills
    (0 when all null). SST and ANOM are the day's own values: all rows of a day
    share them, and a mean of equal values would add rounding noise. Inflows: sum of inflow (0 when all
    null), mean month-to-date mean, max long-run mean. Rows with a null region
    are left out. Then per region in Fecha order the month-to-date mean is
    forward-filled and the long-run mean backward-filled.
    """
    storage = (storage.where(F.col("RegionHidrologica").isNotNull())
               .groupBy("Fecha", "RegionHidrologica")
               .agg(F.avg("VolumenUtilDiarioEnergia").alias("VolumenUtilDiarioEnergia"),
                    F.avg("CapacidadUtilEnergia").alias("CapacidadUtilEnergia"),
                    F.max("VolumenTotalEnergia").alias("VolumenTotalEnergia"),
                    F.coalesce(F.sum("VertimientosEnergia"), F.lit(0.0)).alias("VertimientosEnergia"),
                    F.max("SST").alias("SST"),
                    F.max("ANOM").alias("ANOM")))
    inflows = (filled_inflows.where(F.col("RegionHidrologica").isNotNull())
               .groupBy("Fecha", "RegionHidrologica")
               .agg(F.coalesce(F.sum("AportesHidricosEnergia"), F.lit(0.0)).alias("AportesHidricosEnergia"),
                    F.avg("PromedioAcumuladoEnergia").alias("PromedioAcumuladoEnergia"),
                    F.max("MediaHistoricaEnergia").alias("MediaHistoricaEnergia")))
    joined = storage.join(inflows, ["Fecha", "RegionHidrologica"], "left")
    joined = forward_fill(joined, ["PromedioAcumuladoEnergia"], ["Fecha"], ["RegionHidrologica"])
    joined = backward_fill(joined, ["MediaHistoricaEnergia"], ["Fecha"], ["RegionHidrologica"])
    return joined.select("Fecha", "RegionHidrologica", *REGIONAL_MEASURES, *calendar_columns("Fecha"))


def region_flags(regional: DataFrame, levels=None) -> DataFrame:
    """Append one 0/1 column ``RegionHidrologica_<value>`` per region, in value order."""
    return one_hot(regional, "RegionHidrologica", levels=levels, prefix=REGION_PREFIX)


def scale_detail(detail: DataFrame) -> DataFrame:
    """Min-max scale the four storage measures, SST and ANOM over the whole table."""
    return min_max_scale(detail, DETAIL_SCALED)


def scale_regional(regional: DataFrame) -> DataFrame:
    """Min-max scale every measure, the calendar parts and any region flags, as doubles."""
    flags = [c for c in regional.columns if c.startswith(REGION_PREFIX + "_")]
    return min_max_scale(regional, [*REGIONAL_MEASURES, *CALENDAR, *flags])


def reference_layout(regional_with_flags: DataFrame) -> DataFrame:
    """The keyless layout: the regional columns without Fecha and region, then the flags.

    The year column takes the feed's accented name, ``Año``.
    """
    cols = [c for c in regional_with_flags.columns if c not in ("Fecha", "RegionHidrologica")]
    return regional_with_flags.select(*[column(c).alias("Año") if c == "Anio" else column(c) for c in cols])


def conformed_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detail table from the landed feeds."""
    current = current_storage(read_feed(spark, source_dir, "storage_daily"))
    sites = site_per_code(resolve_site_codes(spark, source_dir))
    return build_detail(current, daily_climate(spark, source_dir), sites)


def conformed_regional(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional table from the landed storage, climate and inflow feeds."""
    inflows = fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily")))
    current = current_storage(read_feed(spark, source_dir, "storage_daily"))
    return build_regional(current.join(F.broadcast(daily_climate(spark, source_dir)), "Fecha"), inflows)


def fill_inflow_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current inflows with gap-filled derived measures."""
    return fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily")))


def detail_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-reservoir daily feature table."""
    return conformed_detail(spark, source_dir)


def regional_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-region daily feature table (keys kept, without the region flags)."""
    return conformed_regional(spark, source_dir)


def detail_features_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-reservoir table with measures and climate min-max scaled.

    The table is written once to the shared checkpoint folder, so fitting the
    bounds and applying them read it instead of conforming the feeds twice.
    """
    return scale_detail(materialize(conformed_detail(spark, source_dir)))


def regional_features_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-region table with every numeric column min-max scaled, keys kept (written once
    to the shared checkpoint folder before the bounds are fitted)."""
    return scale_regional(materialize(conformed_regional(spark, source_dir)))


def regional_features_reference_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-region table in the keyless layout with one 0/1 flag per region."""
    return reference_layout(region_flags(conformed_regional(spark, source_dir)))


def _with(**ctes) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items())


def _reference_sql():
    from caudal.plans.climate import DAILY_CLIMATE_SQL
    from caudal.plans.feeds import INFLOW_CURRENT_UPSERT_SQL, STORAGE_CURRENT_UPSERT_SQL
    from caudal.plans.sites import RESOLVE_SITE_CODES_SQL
    fill = """
SELECT Fecha, CodigoSerieHidrologica, RegionHidrologica, AportesHidricosEnergia,
       last_value(PromedioAcumuladoEnergia IGNORE NULLS) OVER (
         PARTITION BY CodigoSerieHidrologica ORDER BY Fecha
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PromedioAcumuladoEnergia,
       first_value(MediaHistoricaEnergia IGNORE NULLS) OVER (
         PARTITION BY CodigoSerieHidrologica ORDER BY Fecha
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS MediaHistoricaEnergia
FROM cur_inflow"""
    site = """
SELECT CodigoEmbalse, arg_min(latitude, (CASE WHEN match = 'name' THEN 0 ELSE 1 END, reservoir, elementId)) AS latitude,
       arg_min(longitude, (CASE WHEN match = 'name' THEN 0 ELSE 1 END, reservoir, elementId)) AS longitude
FROM resolved WHERE CodigoEmbalse IS NOT NULL GROUP BY CodigoEmbalse"""
    detail = """
SELECT c.Fecha, c.CodigoEmbalse, c.VolumenUtilDiarioEnergia, c.CapacidadUtilEnergia, c.VolumenTotalEnergia,
       c.VertimientosEnergia, c.RegionHidrologica, k.SST, k.ANOM, s.latitude, s.longitude,
       CAST(day(c.Fecha) AS INTEGER) AS Dia, CAST(month(c.Fecha) AS INTEGER) AS Mes,
       CAST(year(c.Fecha) AS INTEGER) AS Anio
FROM cur_storage c JOIN clim k ON c.Fecha = k.Fecha LEFT JOIN site s ON c.CodigoEmbalse = s.CodigoEmbalse"""
    regional = """
SELECT a.Fecha, a.RegionHidrologica, a.VolumenUtilDiarioEnergia, a.CapacidadUtilEnergia, a.VolumenTotalEnergia,
       a.VertimientosEnergia, a.SST, a.ANOM, b.AportesHidricosEnergia,
       last_value(b.PromedioAcumuladoEnergia IGNORE NULLS) OVER (
         PARTITION BY a.RegionHidrologica ORDER BY a.Fecha
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PromedioAcumuladoEnergia,
       first_value(b.MediaHistoricaEnergia IGNORE NULLS) OVER (
         PARTITION BY a.RegionHidrologica ORDER BY a.Fecha
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS MediaHistoricaEnergia,
       CAST(day(a.Fecha) AS INTEGER) AS Dia, CAST(month(a.Fecha) AS INTEGER) AS Mes,
       CAST(year(a.Fecha) AS INTEGER) AS Anio
FROM (SELECT Fecha, RegionHidrologica, avg(VolumenUtilDiarioEnergia) AS VolumenUtilDiarioEnergia,
             avg(CapacidadUtilEnergia) AS CapacidadUtilEnergia, max(VolumenTotalEnergia) AS VolumenTotalEnergia,
             coalesce(sum(VertimientosEnergia), 0) AS VertimientosEnergia, max(SST) AS SST, max(ANOM) AS ANOM
      FROM detail WHERE RegionHidrologica IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT Fecha, RegionHidrologica, coalesce(sum(AportesHidricosEnergia), 0) AS AportesHidricosEnergia,
                  avg(PromedioAcumuladoEnergia) AS PromedioAcumuladoEnergia,
                  max(MediaHistoricaEnergia) AS MediaHistoricaEnergia
           FROM filled WHERE RegionHidrologica IS NOT NULL GROUP BY ALL) b
  ON a.Fecha = b.Fecha AND a.RegionHidrologica = b.RegionHidrologica"""
    base = dict(cur_storage=STORAGE_CURRENT_UPSERT_SQL, clim=DAILY_CLIMATE_SQL,
                resolved=RESOLVE_SITE_CODES_SQL, site=site, detail=detail)
    return {
        "fill_inflow_gaps": _with(cur_inflow=INFLOW_CURRENT_UPSERT_SQL) + fill,
        "detail_features": _with(**base) + "\nSELECT * FROM detail",
        "regional_features": _with(**base, cur_inflow=INFLOW_CURRENT_UPSERT_SQL, filled=fill,
                                   regional=regional) + "\nSELECT * FROM regional",
    }


_SQL = _reference_sql()
FILL_INFLOW_GAPS_SQL = _SQL["fill_inflow_gaps"]
DETAIL_FEATURES_SQL = _SQL["detail_features"]
REGIONAL_FEATURES_SQL = _SQL["regional_features"]


def _scaled_sql(base_sql: str, columns: list[str], scaled: list[str]) -> str:
    cols = []
    for c in columns:
        if c not in scaled:
            cols.append(c)
            continue
        cols.append(f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
                    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}")
    return f"WITH t AS ({base_sql}) SELECT {', '.join(cols)} FROM t"


DETAIL_FEATURES_SCALED_SQL = _scaled_sql(DETAIL_FEATURES_SQL, DETAIL_COLUMNS, DETAIL_SCALED)
REGIONAL_FEATURES_SCALED_SQL = _scaled_sql(REGIONAL_FEATURES_SQL, REGIONAL_COLUMNS, [*REGIONAL_MEASURES, *CALENDAR])
