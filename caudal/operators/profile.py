"""Profiling operators: describe, frequencies, null counts, quantile fences, densities.

Statistics of many columns are computed in one aggregate over the wide table
(one scan, partial aggregation before the shuffle) and turned into long rows
with ``inline``, instead of one pass per column.

Exact quantiles interpolate at position ``(n - 1) q`` of the sorted values
(:func:`caudal.operators.quantiles.group_quantiles`, which spreads each group
over the cluster). The ``approx=True`` variants use ``percentile_approx`` (a
bounded summary with rank error at most ``n / accuracy``) in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from caudal.operators.features import min_max_bounds
from caudal.operators.joins import spread_for_compute
from caudal.sources.zones import materialize
from caudal.operators.quantiles import group_quantiles

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10000


def _quantiles(col: Column, approx: bool, accuracy: int = APPROX_ACCURACY) -> Column:
    if approx:
        return F.percentile_approx(col, QUARTILES, accuracy)
    return F.percentile(col, F.array(*[F.lit(q) for q in QUARTILES]))


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, column, value)``: one row per input row and column, nulls dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in cols])).alias("p")
    return (df.select(*keep, pairs).select(*keep, "p.column", "p.value").where(F.col("value").isNotNull()))


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False,
                     label: str | None = None) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max of each column's non-null values.

    One row per column (with ``dataset`` = ``label`` when given). Everything
    but ``count`` is null for an all-null column; ``std`` needs two values.
    Moments and extremes come from one aggregate over the wide table; exact
    quartiles from :func:`group_quantiles` over the long (column, value) form,
    approximate ones from the same aggregate.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if approx:
            aggs.append(_quantiles(x, True).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        q = F.col(f"q{i}") if approx else F.lit(None).cast("array<double>")
        fields = [F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                  F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), q.alias("q"),
                  F.col(f"hi{i}").alias("max")]
        rows.append(F.struct(*fields))
    out = wide.select(F.inline(F.array(*rows)))
    if not approx:
        exact = group_quantiles(_long(df, cols), ["column"], "value", QUARTILES).select(
            "column", F.col("q").alias("_q"))
        out = out.drop("q").join(F.broadcast(exact), "column", "left").withColumnRenamed("_q", "q")
    out = out.select(*([F.lit(label).alias("dataset")] if label is not None else []), "column", "count", "mean",
                     "std", "min", F.get("q", 0).alias("p25"), F.get("q", 1).alias("p50"),
                     F.get("q", 2).alias("p75"), "max")
    return out


def value_counts(df: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """``(column, value, count)`` for every distinct non-null value of each text column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("p"))
    counts = (long.select("p.column", "p.value").where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    if label is not None:
        counts = counts.select(F.lit(label).alias("dataset"), "*")
    return counts


def describe_categorical(df: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """count, unique, top (most frequent; ties to the smallest value) and freq per text column.

    Columns without values give count 0, unique 0 and null top and freq.
    """
    counts = value_counts(df, cols)
    summary = counts.groupBy("column").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("count")).alias("nf"), F.col("value").alias("v"))).alias("best"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    out = names.join(summary, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("best.v").alias("top"), (-F.col("best.nf")).cast("long").alias("freq"), "_i")
    out = out.orderBy("_i").drop("_i")
    if label is not None:
        out = out.select(F.lit(label).alias("dataset"), "*")
    return out


def null_profile(df: DataFrame, label: str | None = None) -> DataFrame:
    """Per column: its simple type name, non-null count and the table's row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(*([F.lit(label).alias("dataset")] if label is not None else []),
                     F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").alias("non_null"), F.col("_rows").alias("rows"))
            for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*rows)))


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (nulls first) with a 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge, so no
    full sort or shuffle of the table happens.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns)


def _fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def _fences_from_long(long: DataFrame, by: Sequence[str], approx: bool) -> DataFrame:
    if approx:
        q = long.groupBy(*by, "column").agg(_quantiles(F.col("value"), True).alias("q"))
    else:
        q = group_quantiles(long, [*by, "column"], "value", QUARTILES)
    lo, hi = _fences(F.get("q", 0), F.get("q", 2))
    return q.select(*by, "column", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                    F.get("q", 2).alias("q3"), lo.alias("lower"), hi.alias("upper"))


def quartile_fences(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                    approx: bool = False) -> DataFrame:
    """Per group and column: q1, median, q3, lower and upper fences (1.5 IQR)."""
    return _fences_from_long(_long(df, cols, list(by)), by, approx)


def iqr_outliers(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str], by: Sequence[str] = (),
                 approx: bool = False, with_fences: bool = False) -> DataFrame:
    """Rows strictly outside their column's interquartile fences, once per offending column.

    Returns ``(id_cols..., column, value)`` (plus ``lower, upper`` when asked).
    Fences are computed per ``by`` group (whole table when empty). The fence
    table has one row per group and column; it is joined back on the group
    keys and the column name, so the long observation table is never compared
    with more than its own group's fences.
    """
    long = _long(df, cols, [*id_cols, *[c for c in by if c not in id_cols]])
    if not approx:
        # The observations feed the group count, the quantiles and the fence
        # join; writing them once avoids recomputing their plan per pass.
        long = materialize(long)
    fences = _fences_from_long(long, by, approx).select(*by, "column", "lower", "upper")
    # One fence row per group and column. Without groups the table has one
    # row per column and is broadcast outright (a shuffle on the column name
    # would put each column's observations on a single task). With groups it
    # is derived from the observations themselves; the adaptive planner
    # broadcasts it from its measured size, or else splits skewed partitions
    # of the join.
    if not by:
        fences = F.broadcast(fences)
    joined = long.join(fences, [*by, "column"])
    out = joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    cols_out = [*id_cols, "column", "value"] + (["lower", "upper"] if with_fences else [])
    return out.select(*cols_out)


def series_outliers(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """As ``iqr_outliers`` with fences, for groups that fit one task, such as series with a row a day.

    The rows are dealt out by group once and meet their fences there: nothing is
    written in between, and a row only becomes several if it has several outliers.
    """
    group = Window.partitionBy(*by)
    quartiles = F.array(F.lit(QUARTILES[0]), F.lit(QUARTILES[2]))
    rows = df.dropna(subset=list(by)).select(
        *id_cols, *[c for c in by if c not in id_cols], *[F.col(c).cast("double").alias(c) for c in cols])
    rows = rows.select("*", *[F.percentile(c, quartiles).over(group).alias(f"_q{i}") for i, c in enumerate(cols)])
    measures = []
    for i, c in enumerate(cols):
        lower, upper = _fences(F.get(f"_q{i}", 0), F.get(f"_q{i}", 1))
        measures.append(F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), lower.alias("lower"), upper.alias("upper")))
    outside = F.filter(F.array(*measures), lambda m: (m["value"] < m["lower"]) | (m["value"] > m["upper"]))
    return rows.select(*id_cols, F.inline(outside))


def box_stats(df: DataFrame, col: str, by: Sequence[str], approx: bool = False) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers (extreme values inside the fences) and outlier count."""
    rows = df.where(F.col(col).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    rows = rows.select(*by, F.col(col).cast("double").alias(col))
    if not approx:
        # The observations feed the quantiles and the whisker pass; writing
        # them once avoids recomputing their plan per pass.
        rows = materialize(rows)
    if approx:
        q = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _quantiles(F.col(col).cast("double"), True).alias("q"))
    else:
        q = group_quantiles(rows, by, col, QUARTILES)
    q = q.select(*by, "n", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3"))
    lo, hi = _fences(F.col("q1"), F.col("q3"))
    q = q.withColumns({"_lo": lo, "_hi": hi})
    v = F.col(col)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # One fence row per group, derived from the observations: the adaptive
    # planner broadcasts it from its measured size (or splits a hot group's
    # partition), so the observations are not computed twice for a count.
    fences = q.select(*by, "_lo", "_hi")
    stats = rows.select(*by, v.alias(col)).join(fences, list(by)).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return q.join(stats, list(by)).select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                                          "lower_whisker", "upper_whisker",
                                          F.col("outliers").cast("long").alias("outliers"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts for each column pair ``column_x`` before ``column_y``.

    A value's bin is ``floor((v - min) / (max - min) * bins) + 1`` capped at
    ``bins`` (1 for a constant column), with min and max of the column's
    non-null values from one small aggregate. Each row is exploded into its
    complete pairs and counted with partial aggregation.
    """
    bounds = min_max_bounds(df, cols)

    def bin_of(c: str) -> Column:
        lo, hi = bounds[c]
        if lo is None or hi is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(1))
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int") + 1
        # least() skips nulls, so a null value must stay null explicitly.
        return F.when(F.col(c).isNotNull(), F.least(raw, F.lit(bins)))

    # Each row expands into one row per column pair: spread the narrow binned
    # rows over the cores first so the expansion runs wide.
    binned = spread_for_compute(df.select(*[bin_of(c).alias(f"b{i}") for i, c in enumerate(cols)]), [])
    pairs = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            pairs.append(F.struct(F.lit(cols[i]).alias("column_x"), F.lit(cols[j]).alias("column_y"),
                                  F.col(f"b{i}").alias("bin_x"), F.col(f"b{j}").alias("bin_y")))
    long = binned.select(F.inline(F.array(*pairs)))
    return (long.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("column_x", "column_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count")))


# Beyond 39 bandwidths exp(-z^2 / 2) underflows to exactly 0.0 in double precision.
_KERNEL_REACH = 39.0


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on a grid of ``points`` points.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, ``s`` the sample deviation);
    the grid runs from ``min - 3h`` to ``max + 3h``. Columns with fewer than
    two values or no spread give no rows.

    Each distinct value (weighted by its count) visits only the grid points
    within 39 bandwidths, the range where the Gaussian term is not exactly
    zero in double precision, so the result equals the full sum while the work
    per value shrinks as the bandwidth narrows with n. Per-column grid
    parameters come from one small aggregate joined by column name (broadcast:
    one row per column).
    """
    stats = df.agg(*[F.struct(F.count(c).alias("n"), F.stddev_samp(c).alias("s"),
                              F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")
                              ).alias(f"c{i}") for i, c in enumerate(cols)])
    stats = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"c{i}.n").alias("n"), F.col(f"c{i}.s").alias("s"),
                 F.col(f"c{i}.lo").alias("lo"), F.col(f"c{i}.hi").alias("hi")) for i, c in enumerate(cols)])))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    grid = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "column", "n", h.alias("h"), (F.col("lo") - 3 * h).alias("x0"),
        (((F.col("hi") - F.col("lo")) + 6 * h) / F.lit(points - 1)).alias("dx"))
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("p")
    ).select("p.column", "p.v").where(F.col("v").isNotNull())
    # Values per (column, distinct value) first: repeated values are weighted, not repeated.
    # Counting starts before the shuffle, so a value that most rows share crosses it once per task.
    weighted = spread_for_compute(values.groupBy("column", "v").agg(F.count(F.lit(1)).alias("w")), ["column", "v"])
    near = weighted.join(F.broadcast(grid), "column")
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - _KERNEL_REACH * F.col("h") - F.col("x0")) / F.col("dx")))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + _KERNEL_REACH * F.col("h") - F.col("x0")) / F.col("dx")))
    near = near.where(first <= last).select(
        "column", "n", "h", "x0", "dx", "w", "v",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    x = F.col("x0") + F.col("point") * F.col("dx")
    z = (x - F.col("v")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = near.groupBy("column", "point").agg(
        F.sum(F.col("w") * phi).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("x0").alias("x0"), F.first("dx").alias("dx"))
    # Grid points no value reaches have density exactly 0; they are listed too.
    full = grid.select("column", "n", "h", "x0", "dx",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = full.join(dens.select("column", "point", "_s"), ["column", "point"], "left")
    return out.select("column", F.col("point").cast("int").alias("point"),
                      (F.col("x0") + F.col("point") * F.col("dx")).alias("x"),
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"))


def downsample_monthly(df: DataFrame, date_col: str, aggs: dict, by: Sequence[str] = (),
                       count_as: str | None = None) -> DataFrame:
    """One row per series and observed month (month start in ``date_col``).

    ``aggs`` maps a column to 'mean', 'max', 'min' or 'sum'; sums of all-null
    months are 0, the others null. ``count_as`` adds the row count.
    """
    fns = {"mean": F.avg, "max": F.max, "min": F.min}
    exprs = []
    if count_as:
        exprs.append(F.count(F.lit(1)).alias(count_as))
    for c, how in aggs.items():
        if how == "sum":
            exprs.append(F.coalesce(F.sum(c), F.lit(0.0)).alias(c))
        else:
            exprs.append(fns[how](c).alias(c))
    month = F.trunc(date_col, "month").alias(date_col)
    return df.groupBy(*by, month).agg(*exprs)
