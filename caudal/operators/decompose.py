"""Classical seasonal decomposition of regular series (additive or multiplicative).

Trend: centred moving average; for an even period m the ``2 x m`` average
with weights ``1/(2m), 1/m, ..., 1/m, 1/(2m)`` over ``m + 1`` points, for odd
m an equal-weight average of m points; the first and last ``m // 2`` values
are null. Seasonal: the mean of the detrended series per phase (position mod
m), centred by subtracting (or dividing by) the mean of the m phase means.
Residual: what remains. A series that is not regular (gaps), holds a null,
is shorter than 2m or (multiplicative) is not strictly positive gets null
components.

Inputs are period tables (one row per series and period), so each series is
a few hundred rows; windows are partitioned by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _trend(value: Column, w, m: int) -> Column:
    half = m // 2
    if m % 2 == 0:
        inner = F.sum(value).over(w.rowsBetween(-(half - 1), half - 1))
        ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
        full = (F.count(value).over(w.rowsBetween(-half, half)) == m + 1)
        return F.when(full, (inner + 0.5 * ends) / F.lit(float(m)))
    inner = F.sum(value).over(w.rowsBetween(-half, half))
    full = F.count(value).over(w.rowsBetween(-half, half)) == m
    return F.when(full, inner / F.lit(float(m)))


def decompose(df: DataFrame, time_col: str, value_cols: Sequence[str], period: int = 12,
              model: str | dict = "additive", by: Sequence[str] = (), step: str = "month") -> DataFrame:
    """One row per series, measure and period: observed, trend, seasonal, resid.

    ``model`` is 'additive', 'multiplicative' or a map from measure to either.
    ``step`` ('month' or 'day') defines regularity: consecutive rows must be
    one step apart.
    """
    models = model if isinstance(model, dict) else {c: model for c in value_cols}
    long = df.select(*by, time_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("observed"))
        for c in value_cols])).alias("_m")).select(*by, time_col, "_m.measure", "_m.observed")
    keys = [*by, "measure"]
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev = F.lag(time_col).over(w)
    if step == "month":
        gap = F.months_between(F.col(time_col), prev) != 1
    else:
        gap = F.datediff(F.col(time_col), prev) != 1
    mult = F.lit(False)
    for c, how in models.items():
        if how == "multiplicative":
            mult = mult | (F.col("measure") == c)
    tagged = long.withColumns({
        "_pos": F.row_number().over(w) - 1,
        "_gap": F.coalesce(gap, F.lit(False)),
        "_mult": mult,
        "_trend": _trend(F.col("observed"), w, period),
    })
    wk = Window.partitionBy(*keys)
    valid = ((F.count(F.lit(1)).over(wk) >= 2 * period)
             & ~F.max("_gap").over(wk)
             & (F.count("observed").over(wk) == F.count(F.lit(1)).over(wk))
             & (~F.col("_mult") | (F.min("observed").over(wk) > 0)))
    detrended = F.when(F.col("_mult"), F.try_divide(F.col("observed"), F.col("_trend"))).otherwise(
        F.col("observed") - F.col("_trend"))
    tagged = tagged.withColumns({"_valid": valid, "_phase": F.col("_pos") % period, "_detr": detrended})
    phase_mean = F.avg("_detr").over(Window.partitionBy(*keys, "_phase"))
    tagged = tagged.withColumn("_pm", phase_mean)
    # Mean of the m phase means: average the phase mean over one row per phase.
    first_of_phase = F.when(F.col("_pos") < period, F.col("_pm"))
    tagged = tagged.withColumn("_center", F.avg(first_of_phase).over(wk))
    seasonal = F.when(F.col("_mult"), F.col("_pm") / F.col("_center")).otherwise(F.col("_pm") - F.col("_center"))
    tagged = tagged.withColumn("_seasonal", seasonal)
    resid = F.when(F.col("_mult"), F.try_divide(F.col("observed"), F.col("_trend") * F.col("_seasonal"))).otherwise(
        F.col("observed") - F.col("_trend") - F.col("_seasonal"))
    v = F.col("_valid")
    return tagged.select(*by, "measure", time_col, "observed",
                         F.when(v, F.col("_trend")).alias("trend"),
                         F.when(v, F.col("_seasonal")).alias("seasonal"),
                         F.when(v, resid).alias("resid"))
