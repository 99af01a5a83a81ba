"""Sets of tables that are published together.

A release writes its tables to a folder of its own. Only when all are written is it
entered in the list of releases, and readers take the latest one listed. So a run that
fails leaves the earlier tables readable, and no reader meets tables of two runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.sources.sinks import overwrite, row_count


class Release:
    """Tables below ``base`` that become visible together with :meth:`publish`."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.tables: list[tuple[str, str]] = []

    def path(self, zone: str, table: str) -> str:
        return f"{self.base}/releases/{self.name}/{zone}/{table}"

    def write(self, df: DataFrame, zone: str, table: str, partition_by=()) -> DataFrame:
        """Write a table of this release and return it as written."""
        overwrite(df, self.path(zone, table), partition_by)
        self.tables.append((zone, table))
        return self.spark.read.schema(df.schema).parquet(self.path(zone, table))

    def publish(self) -> DataFrame:
        """Make the release the current one; one row per table: zone, table_name and rows (from the files' footers)."""
        counts = None
        for zone, table in self.tables:
            one = row_count(self.spark, self.path(zone, table)).select(
                F.lit(zone).alias("zone"), F.lit(table).alias("table_name"), "rows")
            counts = one if counts is None else counts.unionAll(one)
        entry = counts.withColumn("release", F.lit(self.name)).coalesce(1)
        entry.write.mode("append").parquet(f"{self.base}/releases/published")
        return read_releases(self.spark, self.base).where(F.col("release") == self.name).drop("release")


def read_releases(spark: SparkSession, base: str) -> DataFrame:
    """Every table of every published release: zone, table_name, rows and release."""
    return spark.read.schema("zone string, table_name string, rows long, release string").parquet(
        f"{base.rstrip('/')}/releases/published")


def read_released(spark: SparkSession, base: str, zone: str, table: str) -> DataFrame:
    """A table of the latest published release. Raises FileNotFoundError if there is none."""
    try:
        # Names begin with the time, so the greatest is the latest.
        latest = read_releases(spark, base).agg(F.max("release")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = None
    if latest is None:
        raise FileNotFoundError(f"nothing has been published below {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/releases/{latest}/{zone}/{table}")
