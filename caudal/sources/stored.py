"""Stored tables with one current row per key, brought up to date in place.

A table is Parquet partitioned by the month of its day column. A merge reads and
rewrites only the months in which a row changes, so its cost follows the updates, not
the table. Merging the same updates again, or in other batches, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.operators.latest import latest_by_key
from caudal.sources.sinks import overwrite, replace_partitions
from caudal.sources.zones import materialize

MONTH = "month"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table with its partition column ``month``, or None if nothing is stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def month_of(day: str):
    """The partition a day belongs to; rows without a day have one of their own."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def months_in(df: DataFrame, day: str) -> list[str]:
    """The months ``df`` has rows for: a short list, bounded by the calendar."""
    return [r[0] for r in df.select(month_of(day)).distinct().collect()]


def upsert(updates: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], day: str) -> list[str]:
    """Merge ``updates`` into the table at ``path`` and return the months that were rewritten.

    Per key the row greatest by ``order`` (nulls smallest) stays, whether stored or new.
    ``updates`` need not be reduced to one row per key.
    """
    spark = updates.sparkSession
    columns = [c for c in updates.columns if c not in keys]
    stored = read_stored(spark, path)
    if stored is None:
        overwrite(latest_by_key(updates, keys, order, columns).withColumn(MONTH, month_of(day)), path, [MONTH])
        return months_in(spark.read.parquet(path), day)
    updates = materialize(latest_by_key(updates, keys, order, columns))
    # The partition column is read as it was written, also where all its values look like dates.
    held = stored.where(month_of(day).isin(months_in(updates, day))).select(*updates.columns)
    merged = latest_by_key(held.unionByName(updates), keys, order, columns)
    changed = months_in(merged.subtract(held), day)
    if changed:
        # Written aside first: the months replaced here are also read here.
        merged = materialize(merged.where(month_of(day).isin(changed)).withColumn(MONTH, month_of(day)))
        replace_partitions(merged, path, [MONTH])
    return sorted(changed)
