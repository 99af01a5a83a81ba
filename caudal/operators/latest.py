"""Latest-version selection: one row per key, the greatest by a priority order.

Revised publications make keys repeat. Keeping the greatest row by
``(priority..., tie_breakers...)`` is a commutative, associative and
idempotent merge, so it is expressed as a plain ``max`` of a struct in a hash
aggregate: Spark combines map-side before the shuffle, and any split of the
input into batches, in any order, merged again the same way, gives the same
table. That property is what the upsert and streaming jobs rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (nulls smallest).

    ``order`` lists the priority columns first (for example a publication
    date) and then every column that breaks remaining ties; rows equal in all
    of them are exact repeats and count once. The output keeps ``keys``
    followed by ``columns`` (default: the input's other columns, in order).
    """
    keys = list(keys)
    order = list(order)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = order + [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(payload)])).alias("_best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col(f"_best._{payload.index(c)}").alias(c) for c in columns])


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order`` (nulls smallest)."""
    keys = list(keys)
    order = list(order)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = order + [c for c in columns if c not in order]
    best = F.min(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(payload)])).alias("_best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col(f"_best._{payload.index(c)}").alias(c) for c in columns])
