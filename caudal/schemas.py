"""Declared schemas of the landed feeds and of the cleansed tables.

Feeds are always read with these schemas instead of inference, so a malformed
file fails loudly and the column types of every job are fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIMATE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SITE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RESERVOIR_LISTING = T.StructType([
    T.StructField("Fecha", T.DateType()),
    T.StructField("CodigoEmbalse", T.StringType()),
    T.StructField("NombreEmbalse", T.StringType()),
    T.StructField("FechaEjecucion", T.DateType()),
])

STORAGE_MEASURES = [
    "VolumenUtilDiarioEnergia",
    "CapacidadUtilEnergia",
    "VolumenTotalEnergia",
    "VertimientosEnergia",
]

STORAGE_DAILY = T.StructType([
    T.StructField("FechaPublicacion", T.DateType()),
    T.StructField("Fecha", T.DateType()),
    T.StructField("CodigoEmbalse", T.StringType()),
    T.StructField("RegionHidrologica", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in STORAGE_MEASURES])

INFLOW_MEASURES = [
    "AportesHidricosEnergia",
    "PromedioAcumuladoEnergia",
    "MediaHistoricaEnergia",
]

INFLOW_DAILY = T.StructType([
    T.StructField("FechaPublicacion", T.DateType()),
    T.StructField("Fecha", T.DateType()),
    T.StructField("CodigoSerieHidrologica", T.StringType()),
    T.StructField("RegionHidrologica", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in INFLOW_MEASURES])

VOLUME_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("CodigoEmbalse", T.StringType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("Fecha", T.DateType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("predicted_volume", T.DoubleType()),
    T.StructField("spill_probability", T.DoubleType()),
])

# One record of the reservoir master-data envelope; only the fields the jobs
# use are declared, the rest of each record is ignored by the JSON reader.
SITE_RECORD = T.StructType([
    T.StructField("elementId", T.LongType()),
    T.StructField("reservoir", T.StringType()),
    T.StructField("isReservoirAggregate", T.StringType()),
    T.StructField("hidrologicalRegion", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FEEDS = {
    "climate_lines": CLIMATE_LINES,
    "site_responses": SITE_RESPONSES,
    "reservoir_listing": RESERVOIR_LISTING,
    "storage_daily": STORAGE_DAILY,
    "inflow_daily": INFLOW_DAILY,
    "volume_forecasts": VOLUME_FORECASTS,
}

# Market-data catalog: dataset id to the published dataset name and feed.
MARKET_DATASETS = {
    "B0E933": ("ReservasHidraulicasEnergía", "storage_daily"),
    "A0CF2A": ("ListadoEmbalses", "reservoir_listing"),
    "BA1C55": ("AportesHidricos", "inflow_daily"),
}
