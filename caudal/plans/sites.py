"""Reservoir master data: JSON responses to site rows, snapshots and code resolution.

Each fetched page of the master-data API is stored as one response row whose
body is a JSON envelope ``{"header": {...}, "data": [record, ...]}``. A
snapshot is the union of its pages; a page fetched more than once takes its
latest usable fetch. Site records carry a free-text reservoir label that links
to the reservoir listing only by normalised name, or else by code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from caudal import schemas
from caudal.functions import normalize_key
from caudal.operators.latest import latest_by_key
from caudal.operators.runs import number_runs
from caudal.plans.feeds import clean_directory
from caudal.sources.sinks import overwrite, read_back, replace_partitions
from caudal.sources.tables import read_feed
from caudal.sources.zones import materialize, workspace, zone_path

DEFAULT_AS_OF = dt.date(2026, 12, 31)

SITE_COLUMNS = ["snapshot_date", "elementId", "reservoir", "latitude", "longitude"]


def response_failure(body: Column | None = None, status: Column | None = None) -> Column:
    """The first failing usability check of a response, null if it is usable.

    In order: 'http_status' (not 200), 'unparseable' (null, or anything but one strict JSON value),
    'header_code' (header.code missing or not 200), 'no_data' (data missing,
    null or not a list).
    """
    body = F.col("body") if body is None else body
    status = F.col("http_status") if status is None else status
    # In brackets, text after the value makes the whole invalid; one element means one value.
    listed = F.concat(F.lit("["), body, F.lit("]"))
    valid = F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1)
    code = F.get_json_object(body, "$.header.code")
    data_len = F.json_array_length(F.get_json_object(body, "$.data"))
    return (F.when(status.isNull() | (status != 200), "http_status")
            .when(~F.coalesce(valid, F.lit(False)), "unparseable")
            .when(code.isNull() | ~code.rlike(r"^200(\.0+)?$"), "header_code")
            .when(data_len.isNull(), "no_data"))


def usable_pages(responses: DataFrame) -> DataFrame:
    """The usable response of each (snapshot_date, page): latest fetch, then greatest id."""
    usable = responses.where(response_failure().isNull())
    return latest_by_key(usable, ["snapshot_date", "page"], ["fetched_at", "response_id"], ["body"])


def parse_site_records(responses: DataFrame) -> DataFrame:
    """One row per located record of the usable pages: snapshot_date and the site fields.

    Numbers are read as doubles whether written as integers or decimals.
    Labels are kept unchanged; records without latitude (aggregates) drop.
    """
    records = F.from_json(F.get_json_object("body", "$.data"), T.ArrayType(schemas.SITE_RECORD))
    rows = usable_pages(responses).select("snapshot_date", F.inline(records))
    return rows.where(F.col("latitude").isNotNull()).select(*SITE_COLUMNS)


def invalid_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Responses that cannot be used, with the first failing check as ``reason``."""
    cols = ["response_id", "snapshot_date", "page", F.col("_reason").alias("reason")]
    if with_body:
        cols.append("body")
    return (responses.withColumn("_reason", response_failure())
            .where(F.col("_reason").isNotNull()).select(*cols))


def snapshot_as_of(sites: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The rows of the latest snapshot taken on or before ``as_of``; empty if none.

    The chosen date is an in-plan scalar subquery, so the snapshot filter is a
    plain predicate on the site table (and a partition filter when the sites
    are read from their partitioned zone).
    """
    chosen = (sites.where(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
              .select(F.max("snapshot_date")).scalar())
    return sites.where(F.col("snapshot_date") == chosen)


def code_lookup(directory: DataFrame) -> DataFrame:
    """Keys a site label can match: normalised names (rank 0) and codes (rank 1).

    One row per distinct (key, code, rank), at most two per listing row; the
    site records are joined to it and the adaptive planner broadcasts
    whichever side its measured size allows.
    """
    names = (directory.where(F.col("NombreEmbalse").isNotNull())
             .select(normalize_key("NombreEmbalse").alias("_key"), "CodigoEmbalse", F.lit(0).alias("_rank")))
    codes = (directory.where(F.col("CodigoEmbalse").isNotNull())
             .select(F.col("CodigoEmbalse").alias("_key"), "CodigoEmbalse", F.lit(1).alias("_rank")))
    return names.unionByName(codes).distinct()


def resolve_codes(sites: DataFrame, directory: DataFrame, keys: Sequence[str] = ("elementId",)) -> DataFrame:
    """Resolve each site record's label to reservoir codes.

    A label matches directory rows whose normalised name equals its normalised
    form ('name'); failing that, directory codes equal to its normalised form
    ('code'); failing that it gives one row with a null code ('none'). Nulls
    never match. One left join against the lookup table finds every
    candidate; per record only the best-ranked candidates are kept.
    """
    keys = list(keys)
    s = sites.withColumn("_key", normalize_key("reservoir"))
    cand = s.join(code_lookup(directory), "_key", "left")
    best = F.min("_rank").over(Window.partitionBy(*keys))
    cand = cand.withColumn("_best", best).where(
        F.col("_rank").eqNullSafe(F.col("_best")))
    match = F.when(F.col("_rank") == 0, "name").when(F.col("_rank") == 1, "code").otherwise("none")
    return cand.select(*keys, "reservoir", "CodigoEmbalse", match.alias("match"), "latitude", "longitude",
                       F.col("_key").alias("normalized")).dropDuplicates([*keys, "CodigoEmbalse"])


def site_per_code(resolved: DataFrame) -> DataFrame:
    """One site per reservoir code: a 'name' match before a 'code' match, then the
    smallest label, then the smallest elementId."""
    ranked = (resolved.where(F.col("CodigoEmbalse").isNotNull())
              .withColumn("_rank", F.when(F.col("match") == "name", 0).otherwise(1)))
    best = F.min(F.struct("_rank", "reservoir", "elementId", "latitude", "longitude")).alias("b")
    return ranked.groupBy("CodigoEmbalse").agg(best).select(
        "CodigoEmbalse", *[F.col(f"b.{c}").alias(c) for c in ("latitude", "longitude", "elementId", "reservoir")])


def site_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed site rows of every snapshot date, worked out from the landed responses."""
    return parse_site_records(read_feed(spark, source_dir, "site_responses"))


def ingest_site_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the site rows and raw responses by snapshot date, replacing only the dates processed; return the rows."""
    base, responses = workspace(spark, source_dir), read_feed(spark, source_dir, "site_responses")
    replace_partitions(responses, zone_path(base, "raw", "site_responses"), ["snapshot_date"])
    rows = materialize(parse_site_records(responses))
    replace_partitions(rows, zone_path(base, "cleansed", "sites"), ["snapshot_date"])
    return rows


def validate_site_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write responses that cannot be used to quarantine, with their body and the reason, and return them."""
    path = zone_path(workspace(spark, source_dir), "quarantine", "site_responses")
    bad = invalid_responses(read_feed(spark, source_dir, "site_responses"), with_body=True)
    return read_back(spark, overwrite(bad, path)).drop("body")


def site_snapshot_as_of(spark: SparkSession, source_dir: str,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The site table as of a date: the whole latest snapshot not after it."""
    return snapshot_as_of(site_records(spark, source_dir), as_of)


def resolve_site_codes(spark: SparkSession, source_dir: str,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Site records of the as-of snapshot resolved to reservoir codes."""
    sites = site_snapshot_as_of(spark, source_dir, as_of)
    directory = clean_directory(read_feed(spark, source_dir, "reservoir_listing"))
    return resolve_codes(sites, directory).drop("normalized")


def unresolved_labels(sites: DataFrame, directory: DataFrame) -> DataFrame:
    """Per snapshot, the site records whose label resolves to no code.

    Every snapshot is resolved against the whole listing with the rule of
    :func:`resolve_codes`, keyed by (snapshot_date, elementId), in one plan.
    """
    resolved = resolve_codes(sites, directory, keys=["snapshot_date", "elementId"])
    return resolved.where(F.col("match") == "none").select("snapshot_date", "elementId", "reservoir",
                                                          "normalized")


def unresolved_site_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site labels of each snapshot that resolve to no reservoir code."""
    sites = site_records(spark, source_dir)
    directory = clean_directory(read_feed(spark, source_dir, "reservoir_listing"))
    return unresolved_labels(sites, directory)


def versions_over_time(sites: DataFrame) -> DataFrame:
    """From when to when each site had which label and coordinates, over successive snapshots.

    One row per version and unbroken run of snapshots that hold it; ``valid_to`` is the date of the first
    snapshot without it, null if the last one still has it. Repeated records count once.
    """
    version = ["elementId", "reservoir", "latitude", "longitude"]
    in_order = Window.orderBy("snapshot_date")
    # One row per snapshot, so a single window over all of them is short.
    dates = sites.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(in_order).alias("_number"), F.lead("snapshot_date").over(in_order).alias("_next"))
    held = sites.select("snapshot_date", *version).distinct().join(F.broadcast(dates), "snapshot_date")
    return number_runs(held, F.col("_number"), version, "_run").groupBy(*version, "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("_next", "_number").alias("valid_to"),
        F.count("*").cast("int").alias("snapshots")).drop("_run")


def site_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of every site's label and coordinates."""
    return versions_over_time(site_records(spark, source_dir))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
_RESPONSES_SQL = """
SELECT *, CASE
    WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
    WHEN TRY_CAST(json_extract_string(body, '$.header.code') AS DOUBLE) IS DISTINCT FROM 200 THEN 'header_code'
    WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason
FROM site_responses
"""

USABLE_PAGES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, page
                                            ORDER BY fetched_at DESC, response_id DESC) AS rn
               FROM (""" + _RESPONSES_SQL + """) WHERE reason IS NULL) WHERE rn = 1
"""

INGEST_SITE_SNAPSHOTS_SQL = """
WITH u AS (""" + USABLE_PAGES_SQL + """),
recs AS (SELECT snapshot_date, unnest(from_json(json_extract(body, '$.data'),
           '[{"elementId":"BIGINT","reservoir":"VARCHAR","latitude":"DOUBLE","longitude":"DOUBLE"}]')) AS rec
         FROM u)
SELECT snapshot_date, rec.elementId AS elementId, rec.reservoir AS reservoir,
       rec.latitude AS latitude, rec.longitude AS longitude
FROM recs WHERE rec.latitude IS NOT NULL
"""

VALIDATE_SITE_RESPONSES_SQL = """
SELECT response_id, snapshot_date, page, reason FROM (""" + _RESPONSES_SQL + """) WHERE reason IS NOT NULL
"""

SITE_SNAPSHOT_AS_OF_SQL = """
WITH s AS (""" + INGEST_SITE_SNAPSHOTS_SQL + """)
SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s WHERE snapshot_date <= DATE '2026-12-31')
"""

RESOLVE_SITE_CODES_SQL = """
WITH s AS (SELECT *, strip_accents(replace(reservoir, ' ', '')) AS k FROM (""" + SITE_SNAPSHOT_AS_OF_SQL + """)),
d AS (SELECT DISTINCT CodigoEmbalse, NombreEmbalse FROM reservoir_listing),
byname AS (SELECT DISTINCT s.elementId, d.CodigoEmbalse FROM s JOIN d
           ON strip_accents(replace(d.NombreEmbalse, ' ', '')) = s.k),
bycode AS (SELECT DISTINCT s.elementId, d.CodigoEmbalse FROM s JOIN d ON d.CodigoEmbalse = s.k
           WHERE s.elementId NOT IN (SELECT elementId FROM byname))
SELECT s.elementId, s.reservoir, m.CodigoEmbalse, m.match, s.latitude, s.longitude
FROM s JOIN (SELECT elementId, CodigoEmbalse, 'name' AS match FROM byname
             UNION ALL SELECT elementId, CodigoEmbalse, 'code' FROM bycode) m USING (elementId)
UNION ALL
SELECT elementId, reservoir, NULL, 'none', latitude, longitude FROM s
WHERE elementId NOT IN (SELECT elementId FROM byname UNION ALL SELECT elementId FROM bycode)
"""

UNRESOLVED_SITE_LABELS_SQL = """
WITH s AS (SELECT *, strip_accents(replace(reservoir, ' ', '')) AS k FROM (""" + INGEST_SITE_SNAPSHOTS_SQL + """)),
d AS (SELECT DISTINCT CodigoEmbalse, NombreEmbalse FROM reservoir_listing)
SELECT snapshot_date, elementId, reservoir, k AS normalized FROM s
WHERE k IS NULL OR (k NOT IN (SELECT strip_accents(replace(NombreEmbalse, ' ', '')) FROM d
                              WHERE NombreEmbalse IS NOT NULL)
                    AND k NOT IN (SELECT CodigoEmbalse FROM d))
"""

SITE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM (""" + INGEST_SITE_SNAPSHOTS_SQL + """)),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next
      FROM (SELECT DISTINCT snapshot_date FROM s)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY elementId, reservoir, latitude, longitude ORDER BY n) AS run
      FROM s JOIN d USING (snapshot_date))
SELECT elementId, reservoir, latitude, longitude, min(snapshot_date) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM d) THEN max(next) END AS valid_to, CAST(count(*) AS INTEGER) AS snapshots
FROM r GROUP BY elementId, reservoir, latitude, longitude, run
"""
