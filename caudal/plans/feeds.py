"""Market-data feeds: cleansing, validation and the current (latest-publication) tables.

Daily storage and inflow feeds are publication logs: the same day and series
can be published again later with revised values, and rows repeat. The
cleansed feeds keep every row of a date range; the current tables keep one
row per series and day, the latest publication winning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caudal.functions import nan_to_null, not_contains_keep_null, not_equal_keep_null
from caudal.operators.latest import latest_by_key
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.sinks import overwrite, read_back
from caudal.sources.tables import read_feed
from caudal.sources.zones import workspace, zone_path

DEFAULT_START = dt.date(2013, 1, 1)
SUBTOTAL_MARK = "AGREGADO"
NATIONAL_SERIES = "Colombia"

STORAGE_KEY = ["Fecha", "CodigoEmbalse"]
INFLOW_KEY = ["Fecha", "CodigoSerieHidrologica"]
STORAGE_CLEAN_COLUMNS = ["Fecha", "CodigoEmbalse", "RegionHidrologica", *STORAGE_MEASURES]
INFLOW_CLEAN_COLUMNS = ["Fecha", "CodigoSerieHidrologica", "RegionHidrologica", *INFLOW_MEASURES]
STORAGE_CURRENT_COLUMNS = ["Fecha", "CodigoEmbalse", "FechaPublicacion", "RegionHidrologica",
                           *STORAGE_MEASURES]
INFLOW_CURRENT_COLUMNS = ["Fecha", "CodigoSerieHidrologica", "FechaPublicacion", "RegionHidrologica",
                          *INFLOW_MEASURES]


def default_end(today: dt.date | None = None) -> dt.date:
    """First day of the month the job runs in."""
    today = today or dt.date.today()
    return today.replace(day=1)


def in_range(col: str, start, end) -> Column:
    """Inclusive date-range predicate; it reaches the Parquet scan as pushed filters."""
    return F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def storage_rows(storage: DataFrame) -> Column:
    """Predicate dropping subtotal rows (codes containing AGREGADO, case-sensitive)."""
    return not_contains_keep_null("CodigoEmbalse", SUBTOTAL_MARK)


def inflow_rows(inflows: DataFrame) -> Column:
    """Predicate dropping the national total series (exactly 'Colombia')."""
    return not_equal_keep_null("CodigoSerieHidrologica", NATIONAL_SERIES)


def clean_storage(storage: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """Storage rows in range without subtotals or the publication date; NaN read as null."""
    end = end or default_end()
    kept = storage.where(in_range("Fecha", start, end) & storage_rows(storage))
    return kept.select("Fecha", "CodigoEmbalse", "RegionHidrologica",
                       *[nan_to_null(c).alias(c) for c in STORAGE_MEASURES])


def clean_inflows(inflows: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """Inflow rows in range without the national total or the publication date."""
    end = end or default_end()
    kept = inflows.where(in_range("Fecha", start, end) & inflow_rows(inflows))
    return kept.select("Fecha", "CodigoSerieHidrologica", "RegionHidrologica",
                       *[nan_to_null(c).alias(c) for c in INFLOW_MEASURES])


def clean_directory(listing: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (code, name) pairs of the listing; a null name is a value of its own."""
    rows = listing
    if start is not None or end is not None:
        rows = rows.where(in_range("Fecha", start or DEFAULT_START, end or default_end()))
    return rows.select("CodigoEmbalse", "NombreEmbalse").distinct()


def current_storage(storage: DataFrame) -> DataFrame:
    """One row per (Fecha, CodigoEmbalse): the latest publication, ties by values.

    Among rows tied on the latest publication day the greatest by
    (usable volume, capacity, total volume, spills, region), nulls smallest,
    wins; exact repeats count once.
    """
    rows = storage.where(storage_rows(storage)).select(
        "Fecha", "CodigoEmbalse", "FechaPublicacion", "RegionHidrologica",
        *[nan_to_null(c).alias(c) for c in STORAGE_MEASURES])
    order = ["FechaPublicacion", *STORAGE_MEASURES, "RegionHidrologica"]
    return latest_by_key(rows, STORAGE_KEY, order, STORAGE_CURRENT_COLUMNS[2:]).select(
        *STORAGE_CURRENT_COLUMNS)


def current_inflows(inflows: DataFrame) -> DataFrame:
    """One row per (Fecha, CodigoSerieHidrologica): the latest publication, ties by values."""
    rows = inflows.where(inflow_rows(inflows)).select(
        "Fecha", "CodigoSerieHidrologica", "FechaPublicacion", "RegionHidrologica",
        *[nan_to_null(c).alias(c) for c in INFLOW_MEASURES])
    order = ["FechaPublicacion", *INFLOW_MEASURES, "RegionHidrologica"]
    return latest_by_key(rows, INFLOW_KEY, order, INFLOW_CURRENT_COLUMNS[2:]).select(
        *INFLOW_CURRENT_COLUMNS)


def _failure(key_cols, measures) -> Column:
    missing_key = F.lit(False)
    for c in ["Fecha", "FechaPublicacion", *key_cols]:
        missing_key = missing_key | F.col(c).isNull()
    nan = F.lit(False)
    for c in measures:
        nan = nan | F.coalesce(F.isnan(c), F.lit(False))
    region = F.col("RegionHidrologica")
    return (F.when(missing_key, "missing_key")
            .when(F.col("FechaPublicacion") < F.col("Fecha"), "published_before_day")
            .when(nan, "nan_measure")
            .when(region.isNull() | (F.trim(region) == ""), "missing_region"))


def storage_failure() -> Column:
    """First failing check of a storage row, null if it passes."""
    return _failure(["CodigoEmbalse"], STORAGE_MEASURES)


def inflow_failure() -> Column:
    """First failing check of an inflow row, null if it passes."""
    return _failure(["CodigoSerieHidrologica"], INFLOW_MEASURES)


def invalid_storage(storage: DataFrame) -> DataFrame:
    """Storage rows (subtotals excluded) failing a check, with the reason; NaN kept."""
    return (storage.where(storage_rows(storage)).withColumn("reason", storage_failure())
            .where(F.col("reason").isNotNull()))


def invalid_inflows(inflows: DataFrame) -> DataFrame:
    """Inflow rows (national total excluded) failing a check, with the reason; NaN kept."""
    return (inflows.where(inflow_rows(inflows)).withColumn("reason", inflow_failure())
            .where(F.col("reason").isNotNull()))


def clean_storage_feed(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=None) -> DataFrame:
    """Cleansed storage feed for a date range."""
    return clean_storage(read_feed(spark, source_dir, "storage_daily"), start, end)


def clean_inflow_feed(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=None) -> DataFrame:
    """Cleansed inflow feed for a date range."""
    return clean_inflows(read_feed(spark, source_dir, "inflow_daily"), start, end)


def clean_reservoir_directory(spark: SparkSession, source_dir: str,
                              start=DEFAULT_START, end=None) -> DataFrame:
    """Distinct code and name pairs of the listing for a date range."""
    return clean_directory(read_feed(spark, source_dir, "reservoir_listing"), start, end or default_end())


def validate_storage_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write storage rows downstream jobs cannot use to quarantine, with the reason, and return them."""
    path = zone_path(workspace(spark, source_dir), "quarantine", "storage")
    return read_back(spark, overwrite(invalid_storage(read_feed(spark, source_dir, "storage_daily")), path))


def validate_inflow_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write inflow rows downstream jobs cannot use to quarantine, with the reason, and return them."""
    path = zone_path(workspace(spark, source_dir), "quarantine", "inflows")
    return read_back(spark, overwrite(invalid_inflows(read_feed(spark, source_dir, "inflow_daily")), path))


def inflow_range_extract(spark: SparkSession, source_dir: str,
                         start=dt.date(2013, 5, 1), end=dt.date(2025, 5, 1)) -> DataFrame:
    """Write the raw inflow rows with Fecha in [start, end], nothing cleansed, to the raw zone and return them."""
    rows = read_feed(spark, source_dir, "inflow_daily").where(in_range("Fecha", start, end))
    return read_back(spark, overwrite(rows, zone_path(workspace(spark, source_dir), "raw", "inflow_extract")))


# Reference statements of the feed queries in DuckDB SQL over the landed
# tables, used by the tests to check the Spark plans.
CLEAN_STORAGE_FEED_SQL = """
SELECT Fecha, CodigoEmbalse, RegionHidrologica,
       CASE WHEN isnan(VolumenUtilDiarioEnergia) THEN NULL ELSE VolumenUtilDiarioEnergia END AS VolumenUtilDiarioEnergia,
       CASE WHEN isnan(CapacidadUtilEnergia) THEN NULL ELSE CapacidadUtilEnergia END AS CapacidadUtilEnergia,
       CASE WHEN isnan(VolumenTotalEnergia) THEN NULL ELSE VolumenTotalEnergia END AS VolumenTotalEnergia,
       CASE WHEN isnan(VertimientosEnergia) THEN NULL ELSE VertimientosEnergia END AS VertimientosEnergia
FROM storage_daily
WHERE Fecha BETWEEN DATE '2013-01-01' AND CAST(date_trunc('month', current_date) AS DATE)
  AND (CodigoEmbalse IS NULL OR strpos(CodigoEmbalse, 'AGREGADO') = 0)
"""

CLEAN_INFLOW_FEED_SQL = """
SELECT Fecha, CodigoSerieHidrologica, RegionHidrologica,
       CASE WHEN isnan(AportesHidricosEnergia) THEN NULL ELSE AportesHidricosEnergia END AS AportesHidricosEnergia,
       CASE WHEN isnan(PromedioAcumuladoEnergia) THEN NULL ELSE PromedioAcumuladoEnergia END AS PromedioAcumuladoEnergia,
       CASE WHEN isnan(MediaHistoricaEnergia) THEN NULL ELSE MediaHistoricaEnergia END AS MediaHistoricaEnergia
FROM inflow_daily
WHERE Fecha BETWEEN DATE '2013-01-01' AND CAST(date_trunc('month', current_date) AS DATE)
  AND CodigoSerieHidrologica IS DISTINCT FROM 'Colombia'
"""

CLEAN_RESERVOIR_DIRECTORY_SQL = """
SELECT DISTINCT CodigoEmbalse, NombreEmbalse
FROM reservoir_listing
WHERE Fecha BETWEEN DATE '2013-01-01' AND CAST(date_trunc('month', current_date) AS DATE)
"""

STORAGE_CURRENT_UPSERT_SQL = """
WITH r AS (
  SELECT Fecha, CodigoEmbalse, FechaPublicacion, RegionHidrologica,
         CASE WHEN isnan(VolumenUtilDiarioEnergia) THEN NULL ELSE VolumenUtilDiarioEnergia END AS VolumenUtilDiarioEnergia,
         CASE WHEN isnan(CapacidadUtilEnergia) THEN NULL ELSE CapacidadUtilEnergia END AS CapacidadUtilEnergia,
         CASE WHEN isnan(VolumenTotalEnergia) THEN NULL ELSE VolumenTotalEnergia END AS VolumenTotalEnergia,
         CASE WHEN isnan(VertimientosEnergia) THEN NULL ELSE VertimientosEnergia END AS VertimientosEnergia
  FROM storage_daily
  WHERE CodigoEmbalse IS NULL OR strpos(CodigoEmbalse, 'AGREGADO') = 0)
SELECT Fecha, CodigoEmbalse, FechaPublicacion, RegionHidrologica, VolumenUtilDiarioEnergia,
       CapacidadUtilEnergia, VolumenTotalEnergia, VertimientosEnergia
FROM (SELECT *, row_number() OVER (
        PARTITION BY Fecha, CodigoEmbalse
        ORDER BY FechaPublicacion DESC NULLS LAST, VolumenUtilDiarioEnergia DESC NULLS LAST,
                 CapacidadUtilEnergia DESC NULLS LAST, VolumenTotalEnergia DESC NULLS LAST,
                 VertimientosEnergia DESC NULLS LAST, RegionHidrologica DESC NULLS LAST) AS rn
      FROM r)
WHERE rn = 1
"""

INFLOW_CURRENT_UPSERT_SQL = """
WITH r AS (
  SELECT Fecha, CodigoSerieHidrologica, FechaPublicacion, RegionHidrologica,
         CASE WHEN isnan(AportesHidricosEnergia) THEN NULL ELSE AportesHidricosEnergia END AS AportesHidricosEnergia,
         CASE WHEN isnan(PromedioAcumuladoEnergia) THEN NULL ELSE PromedioAcumuladoEnergia END AS PromedioAcumuladoEnergia,
         CASE WHEN isnan(MediaHistoricaEnergia) THEN NULL ELSE MediaHistoricaEnergia END AS MediaHistoricaEnergia
  FROM inflow_daily
  WHERE CodigoSerieHidrologica IS DISTINCT FROM 'Colombia')
SELECT Fecha, CodigoSerieHidrologica, FechaPublicacion, RegionHidrologica, AportesHidricosEnergia,
       PromedioAcumuladoEnergia, MediaHistoricaEnergia
FROM (SELECT *, row_number() OVER (
        PARTITION BY Fecha, CodigoSerieHidrologica
        ORDER BY FechaPublicacion DESC NULLS LAST, AportesHidricosEnergia DESC NULLS LAST,
                 PromedioAcumuladoEnergia DESC NULLS LAST, MediaHistoricaEnergia DESC NULLS LAST,
                 RegionHidrologica DESC NULLS LAST) AS rn
      FROM r)
WHERE rn = 1
"""

_CHECKS = """
  CASE WHEN Fecha IS NULL OR FechaPublicacion IS NULL OR {key} IS NULL THEN 'missing_key'
       WHEN FechaPublicacion < Fecha THEN 'published_before_day'
       WHEN {nan} THEN 'nan_measure'
       WHEN RegionHidrologica IS NULL OR trim(RegionHidrologica) = '' THEN 'missing_region'
  END"""

VALIDATE_STORAGE_FEED_SQL = f"""
SELECT * FROM (
  SELECT *, {_CHECKS.format(key='CodigoEmbalse', nan=' OR '.join(
      f'coalesce(isnan({c}), false)' for c in STORAGE_MEASURES))} AS reason
  FROM storage_daily
  WHERE CodigoEmbalse IS NULL OR strpos(CodigoEmbalse, 'AGREGADO') = 0)
WHERE reason IS NOT NULL
"""

VALIDATE_INFLOW_FEED_SQL = f"""
SELECT * FROM (
  SELECT *, {_CHECKS.format(key='CodigoSerieHidrologica', nan=' OR '.join(
      f'coalesce(isnan({c}), false)' for c in INFLOW_MEASURES))} AS reason
  FROM inflow_daily
  WHERE CodigoSerieHidrologica IS DISTINCT FROM 'Colombia')
WHERE reason IS NOT NULL
"""

INFLOW_RANGE_EXTRACT_SQL = """
SELECT * FROM inflow_daily WHERE Fecha BETWEEN DATE '2013-05-01' AND DATE '2025-05-01'
"""
