"""Join helpers: broadcast a dimension only behind a check of its size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, functions as F

from caudal.sources.zones import materialize

DEFAULT_MAX_ROWS = 1_000_000


def broadcast_checked(dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows of the (small, derived)
    dimension, so it costs a bounded job; the dimension is written to the
    shared checkpoint folder so the check and the join share one computation.
    Nothing is cached in the session: a later call sees changed files. A broadcast join leaves the fact table where it is: no
    shuffle, and no hot key concentrated on one task. Above the bound the
    join is left to the adaptive planner, which uses measured sizes and
    splits skewed partitions.
    """
    dim = materialize(dim)
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


SPREAD_MAX_BYTES = 1 << 30


def spread_for_compute(df: DataFrame, keys, factor: int = 2, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Partition ``df`` into at least ``factor`` x the cluster's cores ahead of a CPU-heavy step.

    For a CPU-heavy step on a small input (distinct values against a density
    grid, per-series solves, pair expansions), adaptive coalescing would pack
    the input into a few partitions by size and leave cores idle. With
    ``keys`` the rows are hash-partitioned on them: a following aggregate,
    grouped map or window on the same keys reuses this partitioning, so no
    shuffle is added. Without keys the rows are spread round-robin, which is
    an extra shuffle; it is only done while the optimizer's size estimate is
    below ``max_bytes``, since a large input is already spread over many
    partitions.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * factor)
    if keys:
        # A session set up for large shuffles keeps its own, higher number.
        return df.repartition(max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(n) if int(str(estimate)) <= max_bytes else df


#: Rows that one task handles, on average, after ``spread_by_rows``.
TASK_ROWS = 250_000


def spread_by_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Partition ``df`` on ``keys`` into more partitions the more rows it has, for steps that sort a partition.

    Aggregates and windows on the same keys reuse this partitioning, and nothing is
    sorted before the shuffle, where a task's share depends on how files are split.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / TASK_ROWS)), *keys)
