"""Climate index: parse landed text lines, quarantine bad ones, make the index daily.

The index is landed as whitespace-separated text files with a header
``SEAS YR TOTAL ANOM`` and one line per three-month season. Each season maps to
its middle month. Files overlap and later files revise months, so a month
takes the line of the most recently fetched file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caudal.functions import date_from_parts, map_values
from caudal.operators.fill import upsample_daily
from caudal.operators.latest import latest_by_key
from caudal.sources.sinks import overwrite, read_back
from caudal.sources.tables import read_feed
from caudal.sources.zones import workspace, zone_path

# Three-letter season codes and their middle month.
SEASON_MONTH = {
    "DJF": 1, "JFM": 2, "FMA": 3, "MAM": 4, "AMJ": 5, "MJJ": 6,
    "JJA": 7, "JAS": 8, "ASO": 9, "SON": 10, "OND": 11, "NDJ": 12,
}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _fields(line: Column) -> Column:
    trimmed = F.regexp_replace(line, r"^[ \t]+|[ \t\r]+$", "")
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, r"[ \t]+"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into fields and tag it: header, blank, data or a failure reason.

    Adds ``_kind`` ('blank', 'header', 'data' or a reason: 'field_count',
    'unknown_season', 'bad_number') and the parsed ``Date``, ``SST`` and ``ANOM``
    of data lines. Everything stays a column expression, so parsing runs in
    the scan's stage with whole-stage code generation.
    """
    f = F.col("_f")
    month = map_values(F.get(f, 0), SEASON_MONTH)
    year = F.get(f, 1).try_cast("int")
    numeric = (F.get(f, 1).rlike(_INTEGER) & year.isNotNull()
               & F.get(f, 2).rlike(_DECIMAL) & F.get(f, 3).rlike(_DECIMAL))
    kind = (F.when(F.size(f) == 0, "blank")
            .when(F.get(f, 0) == "SEAS", "header")
            .when(F.size(f) != 4, "field_count")
            .when(month.isNull(), "unknown_season")
            .when(~numeric, "bad_number")
            .otherwise("data"))
    data = F.col("_kind") == "data"
    return (lines.withColumn("_f", _fields(F.col("line")))
            .withColumn("_kind", kind)
            .withColumns({
                "Date": F.when(data, date_from_parts(F.get("_f", 1).try_cast("int"),
                                                     map_values(F.get("_f", 0), SEASON_MONTH))),
                "SST": F.when(data, F.get("_f", 2).try_cast("double")),
                "ANOM": F.when(data, F.get("_f", 3).try_cast("double")),
            }))


def parse_climate_lines(lines: DataFrame) -> DataFrame:
    """One row per month found: ``Date, SST, ANOM``; the latest fetched file wins.

    Ties on ``fetched_at`` go to the greater file name, then the greater line
    number, so repeated lines never duplicate a month.
    """
    data = classify_lines(lines).where(F.col("_kind") == "data")
    return latest_by_key(data, ["Date"], ["fetched_at", "file_name", "line_no"], ["SST", "ANOM"])


def invalid_climate_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor valid data, with the first failing check."""
    tagged = classify_lines(lines)
    return (tagged.where(~F.col("_kind").isin("blank", "header", "data"))
            .select("file_name", "line_no", "line", F.col("_kind").alias("reason")))


def daily_from_monthly(monthly: DataFrame) -> DataFrame:
    """One row per day from the first to the last month start, with its month's values.

    The range ends on the first day of the last month. A missing month repeats
    the previous month's values; a null value gives null on its days.
    """
    return upsample_daily(monthly, "Date", ["SST", "ANOM"], out_col="Fecha")


def monthly_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed monthly climate index, worked out from the landed lines."""
    return parse_climate_lines(read_feed(spark, source_dir, "climate_lines"))


def ingest_climate_index(spark: SparkSession, source_dir: str, keep_raw: bool = True) -> DataFrame:
    """Write the cleansed monthly index, and if wanted the landed lines as they are; return the index."""
    base = workspace(spark, source_dir)
    if keep_raw:
        overwrite(read_feed(spark, source_dir, "climate_lines"), zone_path(base, "raw", "climate_lines"))
    return read_back(spark, overwrite(monthly_climate(spark, source_dir), zone_path(base, "cleansed", "climate")))


def validate_climate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines that cannot be parsed to quarantine, with their reason, and return them."""
    path = zone_path(workspace(spark, source_dir), "quarantine", "climate_lines")
    return read_back(spark, overwrite(invalid_climate_lines(read_feed(spark, source_dir, "climate_lines")), path))


def daily_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The climate index made daily for joining to daily facts."""
    return daily_from_monthly(monthly_climate(spark, source_dir))


# Reference statements in DuckDB SQL over the landed lines, used by the tests.
_CLASSIFIED_LINES_SQL = r"""
WITH t AS (
  SELECT file_name, fetched_at, line_no, line,
         regexp_replace(line, '^[ \t]+|[ \t\r]+$', '', 'g') AS s
  FROM climate_lines),
f AS (
  SELECT *, CASE WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(s, '[ \t]+') END AS f
  FROM t),
k AS (
  SELECT *, CASE
      WHEN len(f) = 0 THEN 'blank'
      WHEN f[1] = 'SEAS' THEN 'header'
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN list_position(['DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND','NDJ'], f[1]) IS NULL
        THEN 'unknown_season'
      WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                AND regexp_full_match(f[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        THEN 'bad_number'
      ELSE 'data' END AS kind
  FROM f)
"""

INGEST_CLIMATE_INDEX_SQL = _CLASSIFIED_LINES_SQL + """
SELECT Date, SST, ANOM FROM (
  SELECT Date, SST, ANOM, row_number() OVER (
           PARTITION BY Date ORDER BY fetched_at DESC, file_name DESC, line_no DESC) AS rn
  FROM (SELECT make_date(CAST(f[2] AS INTEGER),
                         list_position(['DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND','NDJ'], f[1]),
                         1) AS Date,
               CAST(f[3] AS DOUBLE) AS SST, CAST(f[4] AS DOUBLE) AS ANOM, fetched_at, file_name, line_no
        FROM k WHERE kind = 'data'))
WHERE rn = 1
"""

VALIDATE_CLIMATE_LINES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, line, kind AS reason FROM k WHERE kind NOT IN ('blank', 'header', 'data')
"""

DAILY_CLIMATE_SQL = """
WITH m AS (""" + INGEST_CLIMATE_INDEX_SQL + """),
s AS (SELECT Date, SST, ANOM, coalesce(lead(Date) OVER (ORDER BY Date) - 1, Date) AS e FROM m)
SELECT CAST(d.g AS DATE) AS Fecha, SST, ANOM
FROM s, LATERAL (SELECT unnest(generate_series(s.Date, s.e, INTERVAL 1 DAY)) AS g) d
"""
