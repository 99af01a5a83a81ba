"""Feature engineering: one-hot flags, min-max scaling and mean centring.

Scaling is fit and applied as in MLlib: one aggregate gives the bounds (a
single row), and applying them is a projection with literal parameters that
stays in whole-stage code generation. Fixed bounds can be passed instead, so
that training and scoring tables line up. Means for centring are an in-plan
scalar subquery, evaluated once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, functions as F


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_levels(df: DataFrame, col: str, max_levels: int | None = None) -> list:
    """Sorted distinct non-null values of a categorical column.

    Raises if a caller sets ``max_levels`` and there are more: each level
    becomes a column of a one-hot encoding.
    """
    levels = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col)
    rows = (levels if max_levels is None else levels.limit(max_levels + 1)).collect()
    if max_levels is not None and len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return [r[0] for r in rows]


def one_hot(df: DataFrame, col: str, levels: Sequence | None = None,
            prefix: str | None = None, drop: bool = False, max_levels: int | None = None) -> DataFrame:
    """Append one 0/1 integer column ``<prefix>_<level>`` per level, in level order.

    A null value gives zeros in every flag. Levels come from the data unless
    given; values are compared exactly. Spark's column names ignore case: a flag
    whose name is taken gets ``_2``, ``_3`` and so on at its end.
    """
    if levels is None:
        levels = distinct_levels(df, col, max_levels)
    prefix = prefix or col
    taken, flags = {c.lower() for c in df.columns}, []
    for level in levels:
        names = chain([f"{prefix}_{level}"], (f"{prefix}_{level}_{i}" for i in count(2)))
        name = next(n for n in names if n.lower() not in taken)
        taken.add(name.lower())
        flags.append(F.col(col).eqNullSafe(F.lit(level)).cast("int").alias(name))
    out = df.select("*", *flags)
    return out.drop(col) if drop else out


def min_max_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Fit the scaler: per column, (min, max) of its non-null values.

    One aggregate over the table; only its single row (two numbers per
    column) reaches the driver. The bounds are plain parameters, so a scoring
    table can be scaled with the bounds of its training table.
    """
    row = df.agg(*[F.min(column(c)).cast("double").alias(f"min_{i}") for i, c in enumerate(cols)],
                 *[F.max(column(c)).cast("double").alias(f"max_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"min_{i}"], row[f"max_{i}"]) for i, c in enumerate(cols)}


def min_max_scale(df: DataFrame, cols: Sequence[str],
                  bounds: Mapping[str, tuple] | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` as a double; null stays null.

    If the bounds are equal the result is ``x - min``: 0 in the table they were fitted on.
    """
    if bounds is None:
        bounds = min_max_bounds(df, cols)
    out = {}
    for c in cols:
        lo, hi = bounds[c]
        x = column(c).cast("double")
        if lo is None or hi is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = x - F.lit(float(lo))
        else:
            out[c] = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Per column, the mean of its non-null values as an in-plan scalar subquery."""
    agg = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)])
    means = agg.select(F.struct(*agg.columns).alias("m")).scalar()
    return {c: means[f"m_{i}"] for i, c in enumerate(cols)}


def mean_center(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Subtract each column's whole-table mean; nulls stay null."""
    means = column_means(df, cols)
    return df.withColumns({f"{c}{suffix}": F.col(c) - means[c] for c in cols})
