"""Publishing jobs: refresh the cleansed market feeds and build the result tables.

Both are entry points a scheduler runs. They write to zones below a base
folder, report what they wrote, and give the same data when rerun with the
same arguments. Intermediate results are written and read back, which cuts
the lineage: a lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.plans.climate import daily_from_monthly, invalid_climate_lines, parse_climate_lines
from caudal.plans.features import (DETAIL_COLUMNS, build_detail, build_regional,
                                   fill_inflow_series, region_flags, scale_detail, scale_regional)
from caudal.plans.feeds import (DEFAULT_START, clean_directory, clean_inflows, clean_storage, current_inflows,
                                current_storage, default_end, in_range, invalid_inflows, invalid_storage)
from caudal.plans.sites import (DEFAULT_AS_OF, invalid_responses, parse_site_records, resolve_codes,
                                site_per_code, snapshot_as_of)
from caudal.schemas import MARKET_DATASETS
from caudal.sources.releases import Release
from caudal.sources.sinks import overwrite, read_back, replace_partitions, row_count, with_year
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize, workspace, zone_path


def refresh_market_feeds(spark: SparkSession, source_dir: str, base: str,
                         dataset_ids: Sequence[str] | None = None, start=DEFAULT_START, end=None,
                         keep_raw: bool = False) -> DataFrame:
    """Cleanse and write the chosen market datasets; one row per known id with rows written.

    Unknown ids are ignored and duplicates count once. Cleansed datasets are
    partitioned by year; the raw copy keeps the landed rows of the range.
    """
    end = end or default_end()
    ids = list(MARKET_DATASETS) if dataset_ids is None else list(dict.fromkeys(dataset_ids))
    cleaners = {"B0E933": lambda df: clean_storage(df, start, end),
                "A0CF2A": lambda df: clean_directory(df, start, end),
                "BA1C55": lambda df: clean_inflows(df, start, end)}
    reports = []
    for ds in ids:
        if ds not in MARKET_DATASETS:
            continue
        name, feed = MARKET_DATASETS[ds]
        raw = read_feed(spark, source_dir, feed)
        if keep_raw:
            overwrite(with_year(raw.where(in_range("Fecha", start, end))), zone_path(base, "raw", ds), ["year"])
        clean = cleaners[ds](raw)
        if "Fecha" in clean.columns:
            path = overwrite(with_year(clean), zone_path(base, "cleansed", ds), ["year"])
        else:
            path = overwrite(clean, zone_path(base, "cleansed", ds))
        reports.append(row_count(spark, path).select(F.lit(ds).alias("dataset_id"),
                                                     F.lit(name).alias("dataset_name"),
                                                     F.col("rows").alias("rows_written")))
    if not reports:
        return spark.createDataFrame([], "dataset_id string, dataset_name string, rows_written bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def market_feeds_refresh(spark: SparkSession, source_dir: str, dataset_ids: Sequence[str] | None = None,
                         start=DEFAULT_START, end=None) -> DataFrame:
    """Refresh all market datasets into the source folder's workspace."""
    return refresh_market_feeds(spark, source_dir, workspace(spark, source_dir), dataset_ids, start, end,
                                keep_raw=True)


def publish_climate(spark: SparkSession, source_dir: str, base: str, keep_raw: bool = True) -> str:
    """Write the cleansed monthly index (and the raw lines, and quarantined lines)."""
    lines = read_feed(spark, source_dir, "climate_lines")
    if keep_raw:
        overwrite(lines, zone_path(base, "raw", "climate_lines"))
    overwrite(invalid_climate_lines(lines), zone_path(base, "quarantine", "climate_lines"))
    return overwrite(parse_climate_lines(lines), zone_path(base, "cleansed", "climate"))


def publish_sites(spark: SparkSession, source_dir: str, base: str) -> str:
    """Write raw bodies and cleansed site rows per snapshot date, replacing only the dates processed;
    unusable responses go to quarantine with their body."""
    responses = read_feed(spark, source_dir, "site_responses")
    replace_partitions(responses, zone_path(base, "raw", "site_responses"), ["snapshot_date"])
    overwrite(invalid_responses(responses, with_body=True), zone_path(base, "quarantine", "site_responses"))
    return replace_partitions(parse_site_records(responses), zone_path(base, "cleansed", "sites"),
                              ["snapshot_date"])


def write_results(spark: SparkSession, source_dir: str, as_of: dt.date | str,
                  write: Callable[[DataFrame, str, Sequence[str]], DataFrame]) -> None:
    """Conform the inputs and hand detail, detail_scaled, regional and regional_scaled to ``write``.

    ``write`` stores a table under a name, partitioned by some columns, and returns it as stored. The
    detail table is stored before it is reused, so the scaled tables and the
    regional aggregate read Parquet instead of recomputing the conformance joins.
    """
    current = materialize(current_storage(read_feed(spark, source_dir, "storage_daily")))
    climate_daily = daily_from_monthly(parse_climate_lines(read_feed(spark, source_dir, "climate_lines")))
    sites = snapshot_as_of(parse_site_records(read_feed(spark, source_dir, "site_responses")), as_of)
    directory = clean_directory(read_feed(spark, source_dir, "reservoir_listing"))
    detail = build_detail(current, climate_daily, site_per_code(resolve_codes(sites, directory).drop("normalized")))
    detail = write(detail.withColumn("year", F.col("Anio")), "detail", ["year"]).select(*DETAIL_COLUMNS)
    write(scale_detail(detail).withColumn("year", F.col("Anio")), "detail_scaled", ["year"])
    inflows = fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily")))
    regional = write(region_flags(build_regional(detail, inflows)), "regional", [])
    write(scale_regional(regional), "regional_scaled", [])


def build_result_tables(spark: SparkSession, source_dir: str, base: str | None = None,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Write the four result tables, replacing earlier ones; one row per table with its row count."""
    base = base or workspace(spark, source_dir)
    counts = []

    def write(df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        path = overwrite(df, zone_path(base, "results", name), partition_by)
        counts.append(row_count(spark, path).select(F.lit(name).alias("table_name"), "rows"))
        return read_back(spark, path)

    write_results(spark, source_dir, as_of, write)
    return reduce(DataFrame.unionByName, counts)


def refresh_everything(spark: SparkSession, source_dir: str, base: str, start=DEFAULT_START, end=None,
                       as_of: dt.date | str = DEFAULT_AS_OF, keep_raw: bool = False) -> DataFrame:
    """Turn all landed data into the cleansed, quarantine and result tables and publish them together.

    ``start`` and ``end`` bound the cleansed storage, inflow and directory tables. Tables are read with
    :func:`caudal.sources.releases.read_released`; until the last one is written, and if a step fails, readers keep
    the earlier ones. With ``keep_raw`` the landed feeds are part of the release too. Returns one row per table of the
    cleansed, quarantine and result zones with the rows written.
    """
    end = end or default_end()
    release = Release(spark, base)
    feeds = {name: read_feed(spark, source_dir, name) for name in
             ("climate_lines", "site_responses", "reservoir_listing", "storage_daily", "inflow_daily")}
    if keep_raw:
        for name, feed in feeds.items():
            release.write(feed, "raw", name)
    lines, responses, listing, storage, inflows = feeds.values()
    release.write(parse_climate_lines(lines), "cleansed", "climate")
    release.write(parse_site_records(responses), "cleansed", "sites", ["snapshot_date"])
    release.write(clean_directory(listing, start, end), "cleansed", "directory")
    release.write(with_year(clean_storage(storage, start, end)), "cleansed", "storage", ["year"])
    release.write(with_year(clean_inflows(inflows, start, end)), "cleansed", "inflows", ["year"])
    release.write(invalid_climate_lines(lines), "quarantine", "climate")
    release.write(invalid_responses(responses, with_body=True), "quarantine", "sites")
    release.write(invalid_storage(storage), "quarantine", "storage")
    release.write(invalid_inflows(inflows), "quarantine", "inflows")
    write_results(spark, source_dir, as_of, lambda df, name, by: release.write(df, "results", name, by))
    return release.publish().where("zone <> 'raw'")


def full_refresh(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=None) -> DataFrame:
    """Write and publish all thirteen tables of a source folder; one row per table with the rows written."""
    return refresh_everything(spark, source_dir, workspace(spark, source_dir), start, end)


# Reference statements in DuckDB SQL over the landed tables, used by the tests.

def _reference_sql() -> dict[str, str]:
    from caudal.plans.features import DETAIL_FEATURES_SQL, REGIONAL_FEATURES_SQL
    from caudal.plans.feeds import CLEAN_INFLOW_FEED_SQL, CLEAN_RESERVOIR_DIRECTORY_SQL, CLEAN_STORAGE_FEED_SQL
    refresh = " UNION ALL ".join(
        f"SELECT '{ds}' AS dataset_id, '{MARKET_DATASETS[ds][0]}' AS dataset_name, count(*) AS rows_written "
        f"FROM ({q})" for ds, q in [("B0E933", CLEAN_STORAGE_FEED_SQL), ("A0CF2A", CLEAN_RESERVOIR_DIRECTORY_SQL),
                                    ("BA1C55", CLEAN_INFLOW_FEED_SQL)])
    tables = (f"WITH d AS ({DETAIL_FEATURES_SQL}), r AS ({REGIONAL_FEATURES_SQL}) "
              "SELECT 'detail' AS table_name, count(*) AS rows FROM d "
              "UNION ALL SELECT 'detail_scaled', count(*) FROM d "
              "UNION ALL SELECT 'regional', count(*) FROM r "
              "UNION ALL SELECT 'regional_scaled', count(*) FROM r")
    from caudal.plans.climate import INGEST_CLIMATE_INDEX_SQL, VALIDATE_CLIMATE_LINES_SQL
    from caudal.plans.feeds import VALIDATE_INFLOW_FEED_SQL, VALIDATE_STORAGE_FEED_SQL
    from caudal.plans.sites import INGEST_SITE_SNAPSHOTS_SQL, VALIDATE_SITE_RESPONSES_SQL
    written = [("cleansed", "climate", INGEST_CLIMATE_INDEX_SQL), ("cleansed", "sites", INGEST_SITE_SNAPSHOTS_SQL),
               ("cleansed", "directory", CLEAN_RESERVOIR_DIRECTORY_SQL), ("cleansed", "storage", CLEAN_STORAGE_FEED_SQL),
               ("cleansed", "inflows", CLEAN_INFLOW_FEED_SQL), ("quarantine", "climate", VALIDATE_CLIMATE_LINES_SQL),
               ("quarantine", "sites", VALIDATE_SITE_RESPONSES_SQL), ("quarantine", "storage", VALIDATE_STORAGE_FEED_SQL),
               ("quarantine", "inflows", VALIDATE_INFLOW_FEED_SQL)]
    everything = " UNION ALL ".join(
        [f"SELECT '{zone}' AS zone, '{name}' AS table_name, count(*) AS rows FROM ({q})" for zone, name, q in written]
        + [f"SELECT 'results', table_name, rows FROM ({tables})"])
    return {"market_feeds_refresh": refresh, "build_result_tables": tables, "full_refresh": everything}


_SQL = _reference_sql()
MARKET_FEEDS_REFRESH_SQL = _SQL["market_feeds_refresh"]
BUILD_RESULT_TABLES_SQL = _SQL["build_result_tables"]
FULL_REFRESH_SQL = _SQL["full_refresh"]
