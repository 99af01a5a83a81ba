"""Least squares on two regressors for every group of a table, without leaving the engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Share of the regressors' joint variance below which they count as dependent.
DEPENDENT = 1e-12


def plane_moments(target: Column, first: Column, second: Column,
                  of: Callable[[Column], Column] = lambda aggregate: aggregate) -> Column:
    """All that a least-squares plane needs to know of a group's complete rows, as one struct.

    These are means, variances and covariances, which Spark updates and merges without
    loss of precision, so a group may have any number of rows. ``of`` turns an aggregate
    into one over a window.
    """
    complete = target.isNotNull() & first.isNotNull() & second.isNotNull()
    y, a, b = (F.when(complete, c.cast("double")) for c in (target, first, second))
    moments = {"n": F.count(y), "y": F.avg(y), "a": F.avg(a), "b": F.avg(b), "aa": F.var_pop(a), "bb": F.var_pop(b),
               "ab": F.covar_pop(a, b), "ay": F.covar_pop(a, y), "by": F.covar_pop(b, y)}
    return F.struct(*[of(aggregate).alias(name) for name, aggregate in moments.items()])


def plane_at(moments: Column, first: Column, second: Column) -> Column:
    """The value of the least-squares plane at a point.

    It is null if fewer than three rows were complete or the regressors and the constant
    are linearly dependent.
    """
    m = {name: moments[name] for name in ("n", "y", "a", "b", "aa", "bb", "ab", "ay", "by")}
    spread = m["aa"] * m["bb"] - m["ab"] * m["ab"]
    slope_a = (m["ay"] * m["bb"] - m["by"] * m["ab"]) / spread
    slope_b = (m["by"] * m["aa"] - m["ay"] * m["ab"]) / spread
    return F.when((m["n"] >= 3) & (spread > DEPENDENT * m["aa"] * m["bb"]),
                  m["y"] - slope_a * m["a"] - slope_b * m["b"] + slope_a * first + slope_b * second)
