"""Model evaluation: error metrics, scaled error, ROC points and penalised least squares.

Metrics are grouped aggregates, so scoring many models and horizons is one
shuffle. Ridge fits for a list of penalties share one triangular factor of
the training rows (tall-skinny QR); the small solves run on that factor, and
predictions join the broadcast coefficient rows on the penalty value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from caudal.operators.tsqr import triangular_factor
from caudal.workers import ship_package

EPSILON = float(np.finfo(float).eps)


def r2_expr(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; for a constant target 1 on a perfect fit and 0 otherwise."""
    return F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))


def regression_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = (),
                       digits: int | None = 5) -> DataFrame:
    """Per group: n, mae, rmse and r2 over rows where label and prediction are non-null."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    rows = df.where(y.isNotNull() & p.isNotNull())
    err = y - p
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("sst"))
    def r(c: Column) -> Column:
        return F.bround(c, digits) if digits is not None else c

    return agg.select(*by, F.col("n").cast("long").alias("n"), r(F.col("mae")).alias("mae"),
                      r(F.sqrt("mse")).alias("rmse"), r(r2_expr(F.col("sse"), F.col("sst"))).alias("r2"))


def mase(df: DataFrame, label: str, prediction: str, order_by: Sequence[str], by: Sequence[str],
         digits: int | None = 5, scale_from: DataFrame | None = None) -> DataFrame:
    """Per group: n and MAE / max(mean |y[t] - y[t-1]|, eps), the one-step naive scale
    of the group's own series in ``order_by`` order; null for fewer than two rows.

    ``scale_from`` (columns ``by``, ``order_by`` and ``label``) takes the scale from another series, as the
    textbook form does with the training series; a group without two rows there has no value.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    rows = df.where(y.isNotNull() & p.isNotNull())
    w = Window.partitionBy(*by).orderBy(*order_by)
    step = F.abs(y - F.lag(y).over(w))
    errors = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae")]
    if scale_from is None:
        agg = rows.withColumn("_step", step).groupBy(*by).agg(*errors, F.avg("_step").alias("scale"))
        known = F.col("n") >= 2
    else:
        scales = (scale_from.where(y.isNotNull()).withColumn("_step", step).groupBy(*by).agg(F.avg("_step").alias("scale")))
        agg = rows.groupBy(*by).agg(*errors).join(scales, list(by), "left")
        known = F.col("scale").isNotNull()
    value = F.when(known, F.col("mae") / F.greatest(F.col("scale"), F.lit(EPSILON)))
    value = F.bround(value, digits) if digits is not None else value
    return agg.select(*by, F.col("n").cast("long").alias("n"), value.alias("mase"))


def pooled_naive_scale(df: DataFrame, label: str, series: str, order_by: str) -> Column:
    """Mean |y[t] - y[t-1]| over the rows ordered by (series, order_by), as a scalar subquery.

    Steps inside a series come from a window partitioned by the series; the
    steps between consecutive series (last row of one, first of the next)
    come from the small per-series first/last table. No single-partition
    window over the rows is needed.
    """
    y = F.col(label).cast("double")
    w = Window.partitionBy(series).orderBy(order_by)
    inner = df.select(F.abs(y - F.lag(y).over(w)).alias("d")).agg(
        F.sum("d").alias("s"), F.count("d").alias("c"))
    ends = df.groupBy(series).agg(F.min_by(y, F.col(order_by)).alias("first"),
                                  F.max_by(y, F.col(order_by)).alias("last"))
    ws = Window.orderBy(series)
    between = ends.select(F.abs(F.col("first") - F.lag("last").over(ws)).alias("d")).agg(
        F.sum("d").alias("s"), F.count("d").alias("c"))
    total = inner.unionByName(between).agg((F.sum("s") / F.sum("c")).alias("scale"))
    return total.scalar()


def split_scores(df: DataFrame, label: str, prediction: str, split_col: str, splits: Sequence[str],
                 series: str, order_by: str, by: Sequence[str] = (), digits: int = 5) -> DataFrame:
    """Per split (and ``by`` group): rows, r2 and MASE.

    The MASE scale is the mean one-step change of the label over the split's
    rows in (series, order_by) order; it depends only on the split, so it is
    one scalar subquery per split shared by every ``by`` group (for example
    every penalty of a sweep).
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    parts = []
    for s in splits:
        part = df.where(F.col(split_col) == s)
        base = part.select(series, order_by, label).distinct() if by else part
        scale = pooled_naive_scale(base, label, series, order_by)
        agg = part.groupBy(*by).agg(
            F.count(F.lit(1)).alias("rows"), F.sum((y - p) * (y - p)).alias("sse"),
            (F.var_pop(y) * F.count(F.lit(1))).alias("sst"), F.avg(F.abs(y - p)).alias("mae"))
        parts.append(agg.select(*by, F.lit(s).alias(split_col), F.col("rows").cast("long").alias("rows"),
                                F.bround(r2_expr(F.col("sse"), F.col("sst")), digits).alias("r2"),
                                F.bround(F.col("mae") / F.greatest(scale, F.lit(EPSILON)), digits).alias("mase")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def roc_points(df: DataFrame, score: str, label: str, by: Sequence[str] = (), buckets: int = 1024) -> DataFrame:
    """ROC points per group: an origin row (null threshold, 0, 0), then per distinct score s
    the rates of positives and negatives scoring at least s.

    Rows with a null score or label are dropped; groups without positives or
    without negatives give no rows. Scores are first reduced to one row per
    distinct value with class counts (partial aggregation). The running
    totals are then taken in two levels, so no window holds a whole group:
    approximate quantiles of the distinct scores cut each group into at most
    ``buckets`` score ranges (monotone, so ties share a range); a small table
    of per-range totals gives each range the counts of all higher ranges, and
    a window over the range itself adds the counts at or above each score.
    The cut and carry tables (groups x ranges rows) are derived from the
    scores, so their joins are left to the adaptive planner's measured sizes.
    """
    by = list(by)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    lab = F.col(label).cast("boolean")
    counts = rows.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(lab).alias("pos"), F.count_if(~lab).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    cut_agg = F.percentile_approx("threshold", probs, 10 * buckets).alias("_cuts")
    if by:
        cuts = counts.groupBy(*by).agg(cut_agg)
        tagged = counts.join(cuts, by)
        cut_col = F.col("_cuts")
    else:
        tagged = counts
        cut_col = counts.agg(cut_agg).scalar()
    tagged = tagged.withColumn("_bucket", F.size(F.filter(cut_col, lambda c: c <= F.col("threshold"))))
    tagged = tagged.select(*by, "_bucket", "threshold", "pos", "neg")
    per_bucket = tagged.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(F.col("_bucket").desc())
    above = higher.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    carry = per_bucket.select(*by, "_bucket",
                              F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_cp"),
                              F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_cn"),
                              F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = (tagged.join(carry, [*by, "_bucket"])
           .select(*by, "threshold", (F.col("_cp") + F.sum("pos").over(within)).alias("tp"),
                   (F.col("_cn") + F.sum("neg").over(within)).alias("fp"), "P", "N"))
    cum = cum.where((F.col("P") > 0) & (F.col("N") > 0))
    points = cum.select(*by, "threshold", (F.col("fp") / F.col("N")).alias("fpr"),
                        (F.col("tp") / F.col("P")).alias("tpr"))
    origin = carry.where((F.col("P") > 0) & (F.col("N") > 0)).select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def ridge_coefficients(df: DataFrame, features: Sequence[str], label: str,
                       penalties: Sequence[float]) -> DataFrame:
    """Intercept and coefficients minimising ``sum (y - b - x w)^2 + penalty * |w|^2``.

    The triangular factor R of the complete rows of ``[1, features, label]``
    (a tall-skinny QR over the partitions) turns the objective into a small
    least-squares problem: ``|t - M c|^2 + penalty |w|^2`` with ``M`` and ``t``
    the columns of R, solved for each penalty on R stacked with
    ``sqrt(penalty)`` rows for the coefficients (the intercept is not
    penalised). Penalty 0 is ordinary least squares. Returns one row per
    penalty: ``value, intercept, coef`` (an array in feature order).
    """
    k = len(features)
    factor = triangular_factor(df, [*features, label], intercept=True)
    pens = list(penalties)
    size = k + 2

    def solve(batches):
        for pdf in batches:
            for n_rows, flat in zip(pdf["n"], pdf["r"]):
                r = np.asarray(flat, dtype=float).reshape(size, size)
                m, t = r[:, :k + 1], r[:, k + 1]
                # Unit-norm columns keep magnitudes out of the rank decision; the
                # tolerance is the one a solve on the full table would use.
                norms = np.linalg.norm(m, axis=0)
                norms[norms == 0] = 1.0
                rcond = np.finfo(float).eps * max(int(n_rows), k + 1)
                out = []
                for lam in pens:
                    penalty = np.hstack([np.zeros((k, 1)), np.sqrt(lam) * np.eye(k)]) / norms
                    a = np.vstack([m / norms, penalty])
                    c, *_ = np.linalg.lstsq(a, np.concatenate([t, np.zeros(k)]), rcond=rcond)
                    c = c / norms
                    out.append((float(lam), float(c[0]), [float(v) for v in c[1:]]))
                yield pd.DataFrame(out, columns=["value", "intercept", "coef"])

    ship_package(df.sparkSession)
    return factor.mapInPandas(solve, "value double, intercept double, coef array<double>")


def predict_linear(df: DataFrame, features: Sequence[str], coefficients: DataFrame,
                   penalties: Sequence[float], out: str = "prediction", value_col: str = "value") -> DataFrame:
    """Score every row under every fitted penalty: ``value`` and ``out = b + x w``.

    Each row is repeated once per penalty value and equi-joined with the
    coefficient table, which has one row per penalty (a bound fixed by the
    call) and is therefore broadcast.
    """
    terms = F.col("intercept")
    for i, c in enumerate(features):
        terms = terms + F.col(c).cast("double") * F.get(F.col("coef"), i)
    values = F.explode(F.array(*[F.lit(float(v)) for v in penalties]))
    scored = df.withColumn(value_col, values).join(
        F.broadcast(coefficients.select(value_col, "intercept", "coef")), value_col)
    return scored.withColumn(out, terms).drop("intercept", "coef")
