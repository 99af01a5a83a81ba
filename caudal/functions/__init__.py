"""Column functions: key normalisation, value maps, dates and predicates."""

from caudal.functions.dates import calendar_columns, date_from_parts, month_start
from caudal.functions.keys import normalize_key, normalize_text
from caudal.functions.values import (map_values, nan_to_null, not_contains_keep_null,
                                     not_equal_keep_null, round_half_even)

__all__ = [
    "calendar_columns", "date_from_parts", "map_values", "month_start",
    "nan_to_null", "normalize_key", "normalize_text",
    "not_contains_keep_null", "not_equal_keep_null", "round_half_even",
]
