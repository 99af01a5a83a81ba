"""Scalar column helpers: recoding, NaN handling and rounding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_values(col: Column | str, mapping: Mapping) -> Column:
    """Recode through a dictionary; unknown values and null become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN read as null (Spark aggregates propagate NaN)."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Half-to-even rounding, as Python and NumPy round (Spark's ``round`` is half-up)."""
    return F.bround(_c(col), digits)


def not_equal_keep_null(col: Column | str, value) -> Column:
    """Predicate keeping rows whose value differs from ``value``; null rows are kept."""
    return ~_c(col).eqNullSafe(F.lit(value))


def not_contains_keep_null(col: Column | str, text: str) -> Column:
    """Predicate keeping rows that do not contain ``text`` (case-sensitive); null rows are kept."""
    return ~F.coalesce(F.contains(_c(col), F.lit(text)), F.lit(False))
