"""Unbroken runs in a series, and facts joined to the intervals that cover them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def month_number(day: str | Column) -> Column:
    """Months since year 0, so that successive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def number_runs(df: DataFrame, step: Column, keys: Sequence[str], out: str = "run") -> DataFrame:
    """Number the unbroken runs of ``step`` (an integer, unique per ``keys``).

    Along a run the step and the row's position both grow by one, so their difference
    stays. A missing step, or one that belongs to another key, starts a new run.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(step))
    return df.withColumn(out, step - position)


def months_covered(intervals: DataFrame, first: str, last: str, columns: Sequence[str], out: str = "month") -> DataFrame:
    """One row per month that an interval covers, by the month's first day, with the interval's columns.

    Facts then meet their interval by an equality of months instead of a range condition.
    """
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return intervals.select(F.explode(months).alias(out), *columns)
