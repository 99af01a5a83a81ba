"""Feed cleansing, validation, current tables and the climate index against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from caudal.plans import climate, current, feeds
from tests.compare import assert_same_rows

CASES = [
    (feeds.clean_storage_feed, feeds.CLEAN_STORAGE_FEED_SQL),
    (feeds.clean_inflow_feed, feeds.CLEAN_INFLOW_FEED_SQL),
    (feeds.clean_reservoir_directory, feeds.CLEAN_RESERVOIR_DIRECTORY_SQL),
    (current.storage_current_upsert, feeds.STORAGE_CURRENT_UPSERT_SQL),
    (current.inflow_current_upsert, feeds.INFLOW_CURRENT_UPSERT_SQL),
    (feeds.validate_storage_feed, feeds.VALIDATE_STORAGE_FEED_SQL),
    (feeds.validate_inflow_feed, feeds.VALIDATE_INFLOW_FEED_SQL),
    (feeds.inflow_range_extract, feeds.INFLOW_RANGE_EXTRACT_SQL),
    (climate.ingest_climate_index, climate.INGEST_CLIMATE_INDEX_SQL),
    (climate.validate_climate_lines, climate.VALIDATE_CLIMATE_LINES_SQL),
    (climate.daily_climate, climate.DAILY_CLIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_filters_keep_nulls(spark):
    rows = [("Colombia",), ("colombia",), (None,)]
    df = spark.createDataFrame(rows, "CodigoSerieHidrologica string")
    kept = df.where(feeds.inflow_rows(df)).collect()
    assert sorted(r[0] or "" for r in kept) == ["", "colombia"]
    codes = spark.createDataFrame([("AGREGADO_1",), ("agregado",), (None,)], "CodigoEmbalse string")
    kept = codes.where(feeds.storage_rows(codes)).collect()
    assert sorted(r[0] or "" for r in kept) == ["", "agregado"]


def test_current_storage_is_batch_order_free(spark, sf_small):
    from caudal.sources.tables import read_feed
    raw = read_feed(spark, sf_small, "storage_daily")
    whole = feeds.current_storage(raw)
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    merged = feeds.current_storage(feeds.current_storage(halves[1]).unionByName(
        feeds.current_storage(halves[0]), allowMissingColumns=True))
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0


def test_season_parsing(spark):
    # Made-up index lines covering header, blank, tab and carriage-return cases.
    lines = [("a", dt.datetime(2020, 1, 1), 1, " SEAS YR TOTAL ANOM"),
             ("a", dt.datetime(2020, 1, 1), 2, " DJF 2020 26.5 0.1"),
             ("a", dt.datetime(2020, 1, 1), 3, "NDJ\t2020\t27\t-0.2\r"),
             ("a", dt.datetime(2020, 1, 1), 4, ""),
             ("a", dt.datetime(2020, 1, 1), 5, "Djf 2021 1.0 2.0"),
             ("a", dt.datetime(2020, 1, 1), 6, "MAM 2021 1,0 2.0"),
             ("a", dt.datetime(2020, 1, 1), 7, "MAM 2021 1.0")]
    df = spark.createDataFrame(lines, "file_name string, fetched_at timestamp_ntz, line_no int, line string")
    parsed = {r.Date: (r.SST, r.ANOM) for r in climate.parse_climate_lines(df).collect()}
    assert parsed == {dt.date(2020, 1, 1): (26.5, 0.1), dt.date(2020, 12, 1): (27.0, -0.2)}
    reasons = {r.line_no: r.reason for r in climate.invalid_climate_lines(df).collect()}
    assert reasons == {5: "unknown_season", 6: "bad_number", 7: "field_count"}


def test_storage_scan_prunes(spark, sf_mid):
    plan = feeds.clean_storage_feed(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Fecha), GreaterThanOrEqual(Fecha" in plan
    assert "FechaPublicacion" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_climate_repeats_missing_month(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1.0, 0.5), (dt.date(2020, 2, 1), None, None), (dt.date(2020, 3, 1), 3.0, 1.5)],
        "Date date, SST double, ANOM double")
    daily = climate.daily_from_monthly(monthly).collect()
    assert len(daily) == 61
    assert sum(1 for r in daily if r.SST is None) == 29
