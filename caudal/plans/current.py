"""Stored current tables of the market feeds, and the changes that new publications bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.plans.feeds import (INFLOW_KEY, STORAGE_CURRENT_COLUMNS, STORAGE_CURRENT_UPSERT_SQL, STORAGE_KEY,
                                current_inflows, current_storage)
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.stored import month_of, months_in, read_stored, upsert
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize, workspace, zone_path

DEFAULT_SINCE = dt.date(2026, 11, 30)
STORAGE_ORDER = ["FechaPublicacion", *STORAGE_MEASURES, "RegionHidrologica"]
INFLOW_ORDER = ["FechaPublicacion", *INFLOW_MEASURES, "RegionHidrologica"]


def _until(feed: DataFrame, since: dt.date | str) -> DataFrame:
    return feed.where(F.col("FechaPublicacion") <= F.lit(since).cast("date"))


def _before(feed: DataFrame, path: str, news: DataFrame, since: dt.date | str) -> DataFrame:
    """The stored rows of the months in ``news`` as they were when ``since`` was the last publication day.

    Publications up to ``since`` that the table lacks are merged first. If the table has
    already taken in later ones, the earlier rows are worked out from the feed,
    for the reservoir days in question only.
    """
    spark = feed.sparkSession
    stored = read_stored(spark, path)
    missing = _until(feed, since)
    if stored is not None:
        last = stored.agg(F.max("FechaPublicacion")).first()[0]
        missing = missing.where(F.col("FechaPublicacion") >= F.lit(last)) if last else missing
    upsert(current_storage(missing), path, STORAGE_KEY, STORAGE_ORDER, "Fecha")
    held = spark.read.parquet(path).where(month_of("Fecha").isin(months_in(news, "Fecha")))
    if held.where(F.col("FechaPublicacion") > F.lit(since).cast("date")).isEmpty():
        return held.select(*STORAGE_CURRENT_COLUMNS)
    return current_storage(_until(feed, since).join(news.select(*STORAGE_KEY), STORAGE_KEY, "left_semi"))


def apply_storage_publications(feed: DataFrame, path: str, since: dt.date | str) -> DataFrame:
    """Merge publications after ``since`` into the stored table and return the reservoir days they change.

    ``change`` is 'new' for a day the table lacked and 'revised' for one whose region or
    measures differ; ``previous_volume`` is the usable volume before. A day published
    again with the same values is no change. A second run returns the same rows and
    leaves the table as it is.
    """
    later = feed.where(F.col("FechaPublicacion") > F.lit(since).cast("date"))
    news = materialize(current_storage(later))
    before = _before(feed, path, news, since).select(
        *[F.col(c).alias(f"old_{c}") for c in STORAGE_CURRENT_COLUMNS], F.lit(True).alias("held"))
    same_key = [news[c].eqNullSafe(F.col(f"old_{c}")) for c in STORAGE_KEY]
    differs = F.lit(False)
    for c in ["RegionHidrologica", *STORAGE_MEASURES]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("held").isNull(), "new").when(differs, "revised")
    changes = materialize(news.join(before, same_key, "left").withColumn("change", change).where("change IS NOT NULL").select(
        *STORAGE_CURRENT_COLUMNS, "change", F.col("old_VolumenUtilDiarioEnergia").alias("previous_volume")))
    upsert(news, path, STORAGE_KEY, STORAGE_ORDER, "Fecha")
    return changes


def storage_change_feed(spark: SparkSession, source_dir: str, since: dt.date | str = DEFAULT_SINCE) -> DataFrame:
    """Bring the stored storage table up to date; the reservoir days that are new or revised since ``since``."""
    path = zone_path(workspace(spark, source_dir), "current", "storage_days")
    return apply_storage_publications(read_feed(spark, source_dir, "storage_daily"), path, since)


def storage_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current storage, one row per reservoir and day, merged into the stored table; a later publication wins."""
    rows = materialize(current_storage(read_feed(spark, source_dir, "storage_daily")))
    upsert(rows, zone_path(workspace(spark, source_dir), "current", "storage_days"), STORAGE_KEY, STORAGE_ORDER, "Fecha")
    return rows


def inflow_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current inflows, one row per river series and day, merged into the stored table; a later publication wins."""
    rows = materialize(current_inflows(read_feed(spark, source_dir, "inflow_daily")))
    upsert(rows, zone_path(workspace(spark, source_dir), "current", "inflow_days"), INFLOW_KEY, INFLOW_ORDER, "Fecha")
    return rows


# Reference statement in DuckDB SQL over the landed feed, used by the tests.
STORAGE_CHANGE_FEED_SQL = f"""
WITH new_table AS ({STORAGE_CURRENT_UPSERT_SQL}),
published AS (SELECT * FROM storage_daily WHERE FechaPublicacion <= DATE '2026-11-30'),
old_table AS ({STORAGE_CURRENT_UPSERT_SQL.replace('FROM storage_daily', 'FROM published')})
SELECT n.*, CASE WHEN o.Fecha IS NULL THEN 'new' ELSE 'revised' END AS change,
       o.VolumenUtilDiarioEnergia AS previous_volume
FROM new_table n LEFT JOIN old_table o ON n.Fecha = o.Fecha AND n.CodigoEmbalse = o.CodigoEmbalse
WHERE o.Fecha IS NULL OR (n.RegionHidrologica, n.VolumenUtilDiarioEnergia, n.CapacidadUtilEnergia,
                          n.VolumenTotalEnergia, n.VertimientosEnergia) IS DISTINCT FROM
                         (o.RegionHidrologica, o.VolumenUtilDiarioEnergia, o.CapacidadUtilEnergia,
                          o.VolumenTotalEnergia, o.VertimientosEnergia)
"""
