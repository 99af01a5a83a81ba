"""Projection helpers: pick columns by type and order results by a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

_KINDS = {
    "numeric": (T.NumericType,),
    "text": (T.StringType,),
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "boolean": (T.BooleanType,),
}


def select_by_type(df: DataFrame, kinds: Sequence[str] = ("numeric",), exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the columns whose type is one of ``kinds`` ('numeric', 'text', 'date', 'boolean')."""
    types = tuple(t for k in kinds for t in _KINDS[k])
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, types) and f.name not in exclude]
    return df.select(*[F.col(f"`{n}`") for n in names])


def sort_by_score(df: DataFrame, score: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Order by ``score`` descending (nulls last), then the tie breakers ascending."""
    return df.orderBy(F.col(score).desc_nulls_last(), *[F.col(c).asc() for c in tie_breakers])
