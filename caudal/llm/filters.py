"""Bitmaps of fixed size that tell tasks which rows may matter, so that the rest is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caudal.workers import ship_package

FILTER_BITS = 26


def bitmap(values: DataFrame) -> np.ndarray:
    """A bitmap of 2^FILTER_BITS bits, with one set for each number in the only column of ``values``.

    Its size does not depend on the data. Numbers that share a bit pass later
    filters together, which costs time and changes no result. Nulls set no bit.
    """
    place = F.xxhash64(values.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (values.dropna().select(F.shiftrightunsigned(place, 6).alias("word"), F.expr("1L").alias("one"),
                                   place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which numbers may be in the bitmap, given their ``xxhash64`` column as signed longs."""
    place = hashes & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``wanted``, and perhaps some others, so that the rest is not shuffled."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(shared.value, batch.column("place").to_numpy()))).drop_columns(["place"])

    return rows.withColumn("place", F.xxhash64(column)).mapInArrow(run, rows.schema)
