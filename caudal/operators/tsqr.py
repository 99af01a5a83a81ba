"""Tall-skinny QR: the triangular factor of a table's columns, computed in parallel.

For a table X with n rows and k columns (k small), every partition reduces its
rows to the k x k triangular factor of its own block (``mapInPandas``); the
factors are stacked and factored again in one task, giving R with
``X = Q R`` and Q orthonormal. Because ``|X v| = |R v|`` for every v, any
least-squares problem on the columns of X (regressing one column on others,
with or without a constant, with a ridge penalty) is solved exactly on R,
without forming ``X^T X`` and squaring its condition number. Memory per task
is one partition's block and k x k numbers; nothing but R leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from caudal.workers import ship_package


def _block_factor(block: np.ndarray, k: int) -> np.ndarray:
    if block.shape[0] == 0:
        return np.zeros((0, k))
    r = np.linalg.qr(block, mode="r")
    return r if r.ndim == 2 else r.reshape(-1, k)


def triangular_factor(df: DataFrame, cols: Sequence[str], intercept: bool = False) -> DataFrame:
    """One-row DataFrame ``r`` (array of k*k doubles, row-major) and ``n`` for the
    complete rows of ``cols`` (with a leading column of ones when ``intercept``)."""
    cols = list(cols)
    k = len(cols) + (1 if intercept else 0)
    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).dropna()
    names = [f"c{i}" for i in range(len(cols))]

    def per_partition(batches):
        blocks, n = [], 0
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            if intercept:
                x = np.hstack([np.ones((x.shape[0], 1)), x])
            n += x.shape[0]
            blocks.append(_block_factor(x, k))
            if len(blocks) > 8:
                blocks = [_block_factor(np.vstack(blocks), k)]
        r = _block_factor(np.vstack(blocks), k) if blocks else np.zeros((0, k))
        yield pd.DataFrame({"n": [n], "r": [r.reshape(-1).tolist()]})

    def combine(batches):
        stacked, n = [], 0
        for pdf in batches:
            for count, flat in zip(pdf["n"], pdf["r"]):
                n += int(count)
                if len(flat):
                    stacked.append(np.asarray(flat, dtype=float).reshape(-1, k))
        r = _block_factor(np.vstack(stacked), k) if stacked else np.zeros((0, k))
        full = np.zeros((k, k))
        full[:r.shape[0], :] = r
        yield pd.DataFrame({"n": [n], "r": [full.reshape(-1).tolist()]})

    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("r", T.ArrayType(T.DoubleType()))])
    ship_package(df.sparkSession)
    # Each partition sends k*k numbers; the stack of them is factored in one task. The shuffle
    # before it keeps the partitions' own work parallel.
    return rows.mapInPandas(per_partition, schema).repartition(1).mapInPandas(combine, schema)


def residual_sum_of_squares(r: np.ndarray, target: int, regressors: Sequence[int], n_rows: int) -> float:
    """Least-squares residual sum of squares of column ``target`` on ``regressors``, from R.

    Regressor columns are scaled to unit norm first (the fit does not change),
    so columns of very different magnitudes do not decide the numerical rank;
    singular values below ``eps * max(n_rows, k)`` of the largest count as
    zero, the tolerance a solve on the full table would use, so an exact
    dependence among the regressors is not fitted as signal.
    """
    y = r[:, target]
    if not regressors:
        return float(y @ y)
    z = r[:, list(regressors)]
    norms = np.linalg.norm(z, axis=0)
    keep = norms > 0
    if not keep.any():
        return float(y @ y)
    z = z[:, keep] / norms[keep]
    rcond = np.finfo(float).eps * max(n_rows, z.shape[1])
    beta, *_ = np.linalg.lstsq(z, y, rcond=rcond)
    res = y - z @ beta
    return float(res @ res)
