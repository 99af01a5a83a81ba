"""Correlation operators: pairwise matrix, tidy ranking, rolling and lagged correlation.

Pearson r is computed as ``sxy / sqrt(sxx * syy)`` from Spark's ``regr_*``
aggregates, which use a numerically stable online update and see only the
rows where both sides are non-null. ``try_divide`` makes a constant side give
null instead of the division error ANSI mode raises for ``corr``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from caudal.operators.joins import spread_for_compute
from caudal.workers import ship_package


def safe_r(x: Column, y: Column) -> Column:
    """Pearson r of the complete (x, y) pairs; null below two pairs or on a constant side."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.try_divide(sxy, F.sqrt(sxx * syy)))


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and column pair: count, means, centred sums and extremes of the complete rows."""
    for batch in batches:
        if not len(batch):
            continue
        known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
        values = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
        centre = values.sum(0) / np.maximum(known.sum(0), 1)
        centred, here = np.where(known, values - centre, 0.0), known.astype(float)
        # Entry (i, j) of each matrix is about column i in the rows where column j is known too.
        n, total = here.T @ here, centred.T @ here
        mean = total / np.maximum(n, 1)
        squares, products = (centred ** 2).T @ here - total * mean, centred.T @ centred - total * mean.T
        low, high = (np.column_stack([reduce(np.where(known & known[:, [j]], values, empty), axis=0)
                                      for j in range(known.shape[1])])
                     for reduce, empty in ((np.min, np.inf), (np.max, -np.inf)))
        i, j = np.triu_indices(len(n))
        found = [n[i, j], centre[i] + mean[i, j], centre[j] + mean[j, i], squares[i, j], squares[j, i], products[i, j],
                 low[i, j], high[i, j], low[j, i], high[j, i]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *map(pa.array, found)],
            ["i", "j", "n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"])


def correlation_matrix(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """``(variable_1, variable_2, r)`` for every ordered pair, diagonal included.

    Each pair uses its own complete rows. Every task reduces its rows to one
    small row per unordered column pair, with the pair's count, means and
    centred sums; these rows are then merged by pair. So the rows are read once
    and never multiplied by the number of pairs. The diagonal is 1 wherever the
    column has two distinct values; the triangle is mirrored for both orientations.
    """
    names = list(names or cols)
    narrow = df.select(*[F.col(f"`{c}`").cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    ship_package(df.sparkSession)
    parts = spread_for_compute(narrow, []).mapInArrow(
        _pair_moments, "i int, j int, n double, x double, y double, xx double, yy double, xy double, "
        "x_low double, x_high double, y_low double, y_high double")
    pair = Window.partitionBy("i", "j")
    for side in ("x", "y"):
        mean = F.try_divide(F.sum(F.col("n") * F.col(side)).over(pair), F.sum("n").over(pair))
        parts = parts.withColumn(f"d{side}", F.col(side) - mean)
    sxx, syy, sxy = (F.sum(F.col(a + b) + F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")) for a, b in ("xx", "yy", "xy"))
    varied = (F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high")) & (sxx > 0) & (syy > 0)
    r = parts.groupBy("i", "j").agg(F.when(varied, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy)))).alias("r"))
    label = F.array(*[F.lit(n) for n in names])
    both = F.explode(F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b"))))
                     .otherwise(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                                        F.struct(F.col("j").alias("a"), F.col("i").alias("b")))))
    out = r.select(both.alias("p"), "r")
    return out.select(F.element_at(label, F.col("p.a") + 1).alias("variable_1"),
                      F.element_at(label, F.col("p.b") + 1).alias("variable_2"), "r")


def tidy_correlations(matrix: DataFrame) -> DataFrame:
    """Drop the diagonal and undefined r; add ``abs_r`` and a 1-based ``position``.

    Positions rank by ``abs_r`` descending, then ``variable_1`` and
    ``variable_2`` ascending. The matrix has k^2 rows for k variables, so the
    global ranking window runs on a small table.
    """
    kept = matrix.where((F.col("variable_1") != F.col("variable_2")) & F.col("r").isNotNull())
    kept = kept.withColumn("abs_r", F.abs("r"))
    w = Window.orderBy(F.col("abs_r").desc(), "variable_1", "variable_2")
    return kept.select(F.row_number().over(w).cast("int").alias("position"),
                       "variable_1", "variable_2", "r", "abs_r")


def rolling_correlation(df: DataFrame, x: str, predictors: Sequence[str], order_by: Sequence[str],
                        by: Sequence[str] = (), window: int = 30, names: Sequence[str] | None = None,
                        chunk_rows: int = 100_000, method: str = "exact") -> DataFrame:
    """Trailing ``window``-row Pearson r of ``x`` with each predictor, per series.

    One row per input row and predictor: ``(*by, *order_by, predictor, r)``.
    r is null when the window has fewer than ``window`` rows, when any of them
    lacks either value, or when a side is constant in the window.

    ``method='exact'`` evaluates Spark's stable ``regr_*`` aggregates over a
    sliding frame (cost proportional to rows x window, accurate to rounding).
    ``method='running'`` takes window sums as differences of running sums
    (cost independent of the window, values offset by the series' first value;
    accuracy about 1e-8 in nearly constant windows), with constancy detected
    exactly by counting value changes. Choose it for long windows.

    With series keys the windows are partitioned by the keys. Without keys
    (one pooled series) the table is cut into chunks of ``chunk_rows``
    consecutive rows, each carrying a copy of the ``window - 1`` rows before
    it, so no window ever holds the whole table in one partition.
    """
    names = list(names or predictors)
    if method not in ("exact", "running"):
        raise ValueError(f"unknown method: {method}")
    if by:
        framed, part = df, list(by)
    else:
        framed, part = _chunk_with_halo(df, order_by, window - 1, chunk_rows), ["_chunk"]
    # Sliding frames are CPU-heavy: partition by the series keys into enough
    # tasks for every core (the window needs no further exchange).
    framed = spread_for_compute(framed, part)
    w = Window.partitionBy(*part).orderBy(*order_by)
    builder = _exact_r if method == "exact" else _running_r
    xv = F.col(x).cast("double")
    cols = {f"_r{i}": builder(xv, F.col(p).cast("double"), w, window) for i, p in enumerate(predictors)}
    out = framed.withColumns(cols)
    if not by:
        out = out.where(~F.col("_halo"))
    stacked = F.inline(F.array(*[F.struct(F.lit(nm).alias("predictor"), F.col(f"_r{i}").alias("r"))
                                 for i, nm in enumerate(names)]))
    return out.select(*by, *order_by, stacked)


def _exact_r(xv: Column, yv: Column, w, window: int) -> Column:
    frame = w.rowsBetween(-(window - 1), 0)
    full = (F.count(F.lit(1)).over(frame) == window) & (F.regr_count(yv, xv).over(frame) == window)
    sxx = F.regr_sxx(yv, xv).over(frame)
    syy = F.regr_syy(yv, xv).over(frame)
    sxy = F.regr_sxy(yv, xv).over(frame)
    return F.when(full & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def _running_r(xv: Column, yv: Column, w, window: int) -> Column:
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    n = float(window)

    def windowed(expr: Column) -> Column:
        total = F.coalesce(F.sum(expr).over(run), F.lit(0.0))
        return total - F.coalesce(F.lag(total, window).over(w), F.lit(0.0))

    x0 = F.first(xv, ignorenulls=True).over(run)
    y0 = F.first(yv, ignorenulls=True).over(run)
    complete = xv.isNotNull() & yv.isNotNull()
    cx = F.when(complete, xv - x0)
    cy = F.when(complete, yv - y0)
    cnt = windowed(complete.cast("double"))
    sx, sy = windowed(cx), windowed(cy)
    sxx, syy, sxy = windowed(cx * cx), windowed(cy * cy), windowed(cx * cy)
    # A change between consecutive rows; window - 1 transitions lie inside a window.
    steps_x = F.coalesce(F.sum((xv != F.lag(xv).over(w)).cast("double")).over(run), F.lit(0.0))
    steps_y = F.coalesce(F.sum((yv != F.lag(yv).over(w)).cast("double")).over(run), F.lit(0.0))
    moved_x = steps_x - F.coalesce(F.lag(steps_x, window - 1).over(w), F.lit(0.0))
    moved_y = steps_y - F.coalesce(F.lag(steps_y, window - 1).over(w), F.lit(0.0))
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    ok = (F.row_number().over(w) >= window) & (cnt == n) & (moved_x > 0) & (moved_y > 0) & (vx > 0) & (vy > 0)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), (sxy - sx * sy / n) / F.sqrt(vx * vy))))


def sequence_positions(df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (),
                       bucket: Column | None = None, out: str = "_pos") -> DataFrame:
    """0-based position of each row within its series in ``order_by`` order.

    Rows are numbered inside coarse buckets (default: the calendar month of
    the first order column), and each bucket's offset is the running count
    of the earlier buckets of its series, computed on the small per-bucket
    count table. No window ever holds a whole long series.
    """
    bucket = bucket if bucket is not None else F.trunc(F.col(order_by[0]), "month")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_bucket")
    offsets = counts.select(*by, "_bucket", (F.sum("_n").over(wb) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order_by)
    numbered = tagged.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(offsets, [*by, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_rn")).drop("_bucket", "_offset", "_rn"))


def _chunk_with_halo(df: DataFrame, order_by: Sequence[str], halo: int, chunk_rows: int) -> DataFrame:
    """Tag rows with ``_chunk`` and copy the last ``halo`` rows of each chunk into the next."""
    pos = sequence_positions(df, order_by)
    chunk = F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("long")
    own = pos.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    tail = (pos.where(F.col("_pos") % F.lit(chunk_rows) >= F.lit(chunk_rows - halo))
            .withColumn("_chunk", chunk + 1).withColumn("_halo", F.lit(True)))
    return own.unionByName(tail).drop("_pos")


def _ccf_series(x: np.ndarray, y: np.ndarray, max_lag: int | None) -> np.ndarray:
    """r(k) = sum_t (x[t+k] - mx)(y[t] - my) / ((n - k) sx sy) for k = 0..K."""
    n = len(x)
    top = n - 1 if max_lag is None else min(max_lag, n - 1)
    if n == 0:
        return np.empty(0)
    sx, sy = x.std(), y.std()
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.full(top + 1, np.nan)
    xc, yc = x - x.mean(), y - y.mean()
    if top + 1 <= 64:
        sums = np.array([np.dot(xc[k:], yc[:n - k]) for k in range(top + 1)])
    else:
        size = 1 << int(np.ceil(np.log2(2 * n)))
        fx, fy = np.fft.rfft(xc, size), np.fft.rfft(yc, size)
        sums = np.fft.irfft(fx * np.conj(fy), size)[:top + 1]
    return sums / ((n - np.arange(top + 1)) * sx * sy)


def cross_correlation(df: DataFrame, x: str, predictors: Sequence[str], order_by: str, by: Sequence[str],
                      max_lag: int | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Cross-correlation of ``x`` with each earlier predictor, per series, at every lag.

    For each series and predictor, the rows where both are non-null, in
    ``order_by`` order, are renumbered t = 0..n-1 and
    ``ccf(k) = sum_t (x[t+k] - mean x)(y[t] - mean y) / ((n - k) sx sy)`` with
    population deviations; null when a side is constant. ``max_lag`` bounds k
    (default: every lag up to n - 1).

    A series is one group of ``applyInPandas``: a daily or monthly series per
    entity, bounded by the calendar span. Sums over all lags use an FFT, so a
    group costs O(n log n) instead of the quadratic self-join.
    """
    names = list(names or predictors)
    long = df.select(*by, F.col(order_by).alias("_t"), F.col(x).cast("double").alias("_x"),
                     F.explode(F.array(*[F.struct(F.lit(n).alias("predictor"), F.col(p).cast("double").alias("_y"))
                                         for n, p in zip(names, predictors)])).alias("_p"))
    long = long.select(*by, "_t", "_x", "_p.predictor", "_p._y").where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    schema = T.StructType([df.schema[c] for c in by] + [
        T.StructField("predictor", T.StringType()), T.StructField("lag", T.IntegerType()),
        T.StructField("ccf", T.DoubleType())])
    keys = list(by)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t", kind="stable")
        r = _ccf_series(pdf["_x"].to_numpy(float), pdf["_y"].to_numpy(float), max_lag)
        r = np.where(np.isfinite(r), r, np.nan)
        out = pd.DataFrame({c: pdf[c].iloc[0] for c in keys + ["predictor"]}, index=range(len(r)))
        out["lag"] = np.arange(len(r), dtype="int32")
        out["ccf"] = r
        return out[keys + ["predictor", "lag", "ccf"]]

    ship_package(df.sparkSession)
    out = spread_for_compute(long, [*by, "predictor"]).groupBy(*by, "predictor").applyInPandas(per_series, schema)
    return out.withColumn("ccf", F.nanvl("ccf", F.lit(None).cast("double")))


def peak_lag(ccf: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per series and predictor, the lag of the largest signed ccf; the smallest lag on ties."""
    best = F.max(F.struct(F.col("ccf").alias("c"), (-F.col("lag")).alias("nl"))).alias("b")
    return (ccf.where(F.col("ccf").isNotNull()).groupBy(*by, "predictor").agg(best)
            .select(*by, "predictor", (-F.col("b.nl")).cast("int").alias("lag"), F.col("b.c").alias("ccf")))
