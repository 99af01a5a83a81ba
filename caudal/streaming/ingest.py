"""Continuous ingestion of feed publications with Structured Streaming.

Publications land as Parquet files in a landing folder and are read with a
declared schema. Every micro-batch is handled in ``foreachBatch``:

* its rows are reduced to the latest publication per key and written to a
  log table under ``batch=<id>``, overwriting that batch's folder. A batch
  replayed after a restart therefore rewrites the same folder, and the
  streaming checkpoint records which batches are done;
* rows failing the feed checks are copied to a quarantine table, also per
  batch;
* the current table is the same latest-publication reduce over the whole
  log. That merge is commutative, associative and idempotent, so any split
  of the stream into batches, in any order, with replays, gives the table the
  batch job ``current_storage`` builds from the whole feed.

Derived tables (regional totals, forecast pairs) are recomputed per batch for
the keys the batch touched and written as a new version of those keys; a
reader keeps, per key, the newest version, so a late revision replaces its
old contribution instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from caudal import schemas
from caudal.operators.joins import spread_by_rows
from caudal.operators.latest import latest_by_key
from caudal.plans.feeds import (INFLOW_CURRENT_COLUMNS, INFLOW_KEY, STORAGE_CURRENT_COLUMNS, STORAGE_KEY,
                                current_inflows, current_storage, invalid_inflows, invalid_storage)
from caudal.plans.forecasts import ERROR_COLUMNS, distinct_forecasts, forecast_error_rows
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.zones import zone_path

STORAGE_ORDER = ["FechaPublicacion", *STORAGE_MEASURES, "RegionHidrologica"]
INFLOW_ORDER = ["FechaPublicacion", *INFLOW_MEASURES, "RegionHidrologica"]


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def _read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).parquet(table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_current_storage(spark: SparkSession, table: str) -> DataFrame:
    """The current storage table: latest publication per (Fecha, CodigoEmbalse) over the log."""
    schema = T.StructType([schemas.STORAGE_DAILY[c] for c in STORAGE_CURRENT_COLUMNS])
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    log = spread_by_rows(_read_log(spark, table, schema), *STORAGE_KEY)
    return latest_by_key(log, STORAGE_KEY, STORAGE_ORDER, STORAGE_CURRENT_COLUMNS[2:]).select(
        *STORAGE_CURRENT_COLUMNS)


def read_current_inflows(spark: SparkSession, table: str) -> DataFrame:
    """The current inflow table: latest publication per (Fecha, CodigoSerieHidrologica)."""
    schema = T.StructType([schemas.INFLOW_DAILY[c] for c in INFLOW_CURRENT_COLUMNS])
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    log = _read_log(spark, table, schema)
    return latest_by_key(log, INFLOW_KEY, INFLOW_ORDER, INFLOW_CURRENT_COLUMNS[2:]).select(
        *INFLOW_CURRENT_COLUMNS)


def merge_storage_batch(batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Quarantine failing rows and log the batch's current rows (keys must be present)."""
    _write_batch(invalid_storage(batch), quarantine, batch_id)
    keyed = batch.where(F.col("Fecha").isNotNull() & F.col("CodigoEmbalse").isNotNull())
    _write_batch(current_storage(spread_by_rows(keyed, *STORAGE_KEY)), table, batch_id)


def merge_inflow_batch(batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Quarantine failing rows and log the batch's current rows (keys must be present)."""
    _write_batch(invalid_inflows(batch), quarantine, batch_id)
    keyed = batch.where(F.col("Fecha").isNotNull() & F.col("CodigoSerieHidrologica").isNotNull())
    _write_batch(current_inflows(keyed), table, batch_id)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def storage_stream(spark: SparkSession, landing: str, base: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None):
    """Start the storage ingestion stream; returns the streaming query.

    Tables: ``current/storage_log`` (log of current rows), ``quarantine/storage_stream``
    and the checkpoint ``checkpoints/storage_stream``, all below ``base``.
    """
    reader = spark.readStream.schema(schemas.STORAGE_DAILY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = zone_path(base, "current", "storage_log")
    quarantine = zone_path(base, "quarantine", "storage_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_storage_batch(batch, table, quarantine, batch_id)

    return _run(reader.parquet(landing), handle, zone_path(base, "checkpoints", "storage_stream"),
                available_now, "storage_stream")


def inflow_stream(spark: SparkSession, landing: str, base: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Start the inflow ingestion stream; returns the streaming query."""
    reader = spark.readStream.schema(schemas.INFLOW_DAILY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = zone_path(base, "current", "inflow_log")
    quarantine = zone_path(base, "quarantine", "inflow_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_inflow_batch(batch, table, quarantine, batch_id)

    return _run(reader.parquet(landing), handle, zone_path(base, "checkpoints", "inflow_stream"),
                available_now, "inflow_stream")


def _latest_version(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key; marker rows (``_marker``) are dropped."""
    newest = F.max("batch").over(Window.partitionBy(*keys))
    return (spread_by_rows(versions, *keys).withColumn("_newest", newest)
            .where((F.col("batch") == F.col("_newest")) & ~F.col("_marker")).drop("_marker", "_newest", "batch"))


TOTALS_SCHEMA = T.StructType([
    T.StructField("Fecha", T.DateType()), T.StructField("RegionHidrologica", T.StringType()),
    T.StructField("total_volume", T.DoubleType()), T.StructField("reservoirs", T.LongType()),
    T.StructField("_marker", T.BooleanType())])


def regional_totals(current: DataFrame) -> DataFrame:
    """Per (Fecha, region): total usable volume (null if all null) and distinct reservoirs."""
    return (current.where(F.col("RegionHidrologica").isNotNull())
            .groupBy("Fecha", "RegionHidrologica")
            .agg(F.sum("VolumenUtilDiarioEnergia").alias("total_volume"),
                 F.count_distinct("CodigoEmbalse").alias("reservoirs")))


def regional_totals_stream(spark: SparkSession, landing: str, base: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Start the stream that keeps regional daily totals current as publications arrive.

    Each batch is merged into the current storage log, then the totals of
    every day the batch touched are recomputed from the current rows of those
    days and written as that batch's version of the days (with a marker row
    per day, so a day whose rows all lost their region is emptied too).
    """
    reader = spark.readStream.schema(schemas.STORAGE_DAILY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = zone_path(base, "current", "storage_log_totals")
    quarantine = zone_path(base, "quarantine", "storage_stream_totals")
    totals = zone_path(base, "results", "regional_totals_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_storage_batch(batch, table, quarantine, batch_id)
        days = batch.select("Fecha").where(F.col("Fecha").isNotNull()).distinct()
        current = read_current_storage(batch.sparkSession, table).join(days, "Fecha", "left_semi")
        fresh = regional_totals(current).withColumn("_marker", F.lit(False))
        markers = days.select("Fecha", F.lit(None).cast("string").alias("RegionHidrologica"),
                              F.lit(None).cast("double").alias("total_volume"),
                              F.lit(None).cast("long").alias("reservoirs"), F.lit(True).alias("_marker"))
        _write_batch(fresh.unionByName(markers), totals, batch_id)

    return _run(reader.parquet(landing), handle, zone_path(base, "checkpoints", "regional_totals_stream"),
                available_now, "regional_totals_stream")


def read_regional_totals(spark: SparkSession, base: str) -> DataFrame:
    """The regional totals as of the last processed batch."""
    path = zone_path(base, "results", "regional_totals_log")
    if not _exists(spark, path):
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("_marker")
    return _latest_version(_read_log(spark, path, TOTALS_SCHEMA), ["Fecha"])


PAIR_SCHEMA = T.StructType([schemas.VOLUME_FORECASTS[c] for c in ERROR_COLUMNS[:7]] + [
    T.StructField("actual_volume", T.DoubleType()), T.StructField("error", T.DoubleType()),
    T.StructField("_marker", T.BooleanType())])


def forecast_pairs_stream(spark: SparkSession, forecast_landing: str, storage_landing: str, base: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream pairing forecasts with current observations as either side arrives.

    Both landing folders are read as one tagged stream. Each batch logs its
    storage rows and its forecasts, then recomputes the pairs of every
    (reservoir, day) the batch touched from the whole logs and writes them as
    that batch's version of those keys.
    """
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    storage = reader(schemas.STORAGE_DAILY).parquet(storage_landing).withColumn("_kind", F.lit("storage"))
    forecasts = reader(schemas.VOLUME_FORECASTS).parquet(forecast_landing).withColumn("_kind", F.lit("forecast"))
    tagged = storage.unionByName(forecasts, allowMissingColumns=True)
    table = zone_path(base, "current", "storage_log_pairs")
    quarantine = zone_path(base, "quarantine", "storage_stream_pairs")
    forecast_log = zone_path(base, "current", "forecast_log")
    pairs = zone_path(base, "results", "forecast_pairs_log")
    forecast_cols = [f.name for f in schemas.VOLUME_FORECASTS.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            obs = batch.where(F.col("_kind") == "storage").select(*[f.name for f in schemas.STORAGE_DAILY.fields])
            fc = batch.where(F.col("_kind") == "forecast").select(*forecast_cols)
            merge_storage_batch(obs, table, quarantine, batch_id)
            _write_batch(distinct_forecasts(fc).select(*forecast_cols), forecast_log, batch_id)
            keys = batch.select("CodigoEmbalse", "Fecha").where(
                F.col("CodigoEmbalse").isNotNull() & F.col("Fecha").isNotNull()).distinct()
            current = read_current_storage(session, table).join(keys, ["CodigoEmbalse", "Fecha"], "left_semi")
            all_fc = _read_log(session, forecast_log, schemas.VOLUME_FORECASTS).drop("batch").join(
                keys, ["CodigoEmbalse", "Fecha"], "left_semi")
            fresh = forecast_error_rows(all_fc, current).withColumn("_marker", F.lit(False))
            markers = keys.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in PAIR_SCHEMA.fields
                                    if f.name not in ("CodigoEmbalse", "Fecha", "_marker")],
                                  "CodigoEmbalse", "Fecha", F.lit(True).alias("_marker"))
            _write_batch(fresh.unionByName(markers), pairs, batch_id)
        finally:
            batch.unpersist()

    return _run(tagged, handle, zone_path(base, "checkpoints", "forecast_pairs_stream"), available_now,
                "forecast_pairs_stream")


def read_forecast_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The forecast pairs as of the last processed batch."""
    path = zone_path(base, "results", "forecast_pairs_log")
    if not _exists(spark, path):
        return spark.createDataFrame([], PAIR_SCHEMA).drop("_marker")
    latest = _latest_version(_read_log(spark, path, PAIR_SCHEMA), ["CodigoEmbalse", "Fecha"])
    return latest.select(*ERROR_COLUMNS)


def compact_log(spark: SparkSession, table: str, out: str, kind: str = "storage") -> str:
    """Write the current rows of a merge log to ``out`` as one batch, for readers to switch to.

    The reduced table is a valid log on its own (a single batch), so reading
    ``out`` gives the same current table with one reduce over one row per key
    instead of over every logged batch. The input log is left untouched.
    """
    read = read_current_storage if kind == "storage" else read_current_inflows
    read(spark, table).write.mode("overwrite").parquet(f"{out}/batch=0")
    return out
