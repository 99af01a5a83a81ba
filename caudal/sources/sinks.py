"""Writers of the zones: whole-dataset overwrite and per-partition replacement.

Published tables are Parquet partitioned by a coarse key (year or snapshot
date) so readers prune by it. A dataset overwrite replaces the whole
directory; a partition replacement (``partitionOverwriteMode=dynamic``)
replaces only the partitions present in the written rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Replace the dataset at ``path`` with ``df``; returns the path."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> str:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))
    return path


def with_year(df: DataFrame, date_col: str = "Fecha", name: str = "year") -> DataFrame:
    """Add the partition column ``year`` of a date column."""
    return df.withColumn(name, F.year(date_col))


def read_back(spark: SparkSession, path: str, columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a published dataset, optionally in a fixed column order."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def row_count(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One-row DataFrame ``rows`` with the dataset's row count (from Parquet metadata)."""
    return spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows"))
