"""Gap filling and upsampling of keyed series.

Ordered operators take ``order_by`` (unique within a series) and ``by``, the
series keys. Windows are partitioned by ``by``, so the work spreads over the
series; a series is a daily or monthly sequence, whose length is bounded by
the calendar span rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _window(by: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[str],
                 by: Sequence[str] = ()) -> DataFrame:
    """Replace a null with the nearest earlier non-null value of the same series.

    Leading nulls stay null. Filling twice changes nothing.
    """
    w = _window(by, [F.col(c).asc() for c in order_by]).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[str],
                  by: Sequence[str] = ()) -> DataFrame:
    """Replace a null with the nearest later non-null value of the same series.

    Trailing nulls stay null. The window runs in descending order with a
    running frame, which is linear; an unbounded-following frame would be
    quadratic.
    """
    w = _window(by, [F.col(c).desc() for c in order_by]).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_gaps(df: DataFrame, forward: Sequence[str], backward: Sequence[str],
              order_by: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Forward-fill ``forward`` and backward-fill ``backward`` in one pass each."""
    out = df
    if forward:
        out = forward_fill(out, forward, order_by, by)
    if backward:
        out = backward_fill(out, backward, order_by, by)
    return out


def upsample_daily(periods: DataFrame, date_col: str, value_cols: Sequence[str],
                   by: Sequence[str] = (), out_col: str | None = None,
                   through_period_end: bool = False) -> DataFrame:
    """One row per day from each series' first to last period start, copying the latest row.

    ``periods`` holds one row per series and period start (``date_col`` must be
    unique within a series). Each day takes the values of the row with the
    greatest date not after it, so a missing period repeats the previous one
    and a null value stays null. The range ends on the last period's start day
    unless ``through_period_end`` extends it to the end of that month.
    The input is a period table (a few hundred rows per series), so the
    ordering window is cheap even without series keys.
    """
    out_col = out_col or date_col
    w = _window(by, [F.col(date_col).asc()])
    nxt = F.lead(date_col).over(w)
    last_day = F.last_day(date_col) if through_period_end else F.col(date_col)
    end = F.coalesce(F.date_sub(nxt, 1), last_day)
    spans = periods.select(*by, *value_cols, F.col(date_col).alias("_start"), end.alias("_end"))
    return spans.select(F.explode(F.sequence("_start", "_end")).alias(out_col), *by, *value_cols)
