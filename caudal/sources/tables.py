"""Readers of the landed feed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal import schemas


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` (a key of ``schemas.FEEDS``) from ``source_dir``.

    The declared schema is applied, so Parquet column pruning and filter
    pushdown work from the first operator on.
    """
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
