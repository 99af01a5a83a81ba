"""Date helpers: building and splitting dates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_from_parts(year: Column | str, month: Column | str, day: Column | str | None = None) -> Column:
    """Date from year, month and day (1 when omitted); null when a part is out of range."""
    y, m = _c(year), _c(month)
    d = F.lit(1) if day is None else _c(day)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    valid = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def calendar_columns(col: Column | str = "Fecha", names=("Dia", "Mes", "Anio")) -> list[Column]:
    """Day of month, month and year of a date, as integer columns."""
    c = _c(col)
    return [F.dayofmonth(c).alias(names[0]), F.month(c).alias(names[1]), F.year(c).alias(names[2])]


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")
