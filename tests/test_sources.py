"""Landed-file readers, type selection and zone writers."""

from __future__ import annotations

import datetime as dt
import json
import os

from caudal.operators.select import select_by_type, sort_by_score
from caudal.plans.climate import parse_climate_lines
from caudal.plans.sites import invalid_responses, parse_site_records
from caudal.sources.landed import read_json_responses, read_text_lines
from caudal.sources.sinks import overwrite, replace_partitions


def test_text_files_to_climate_rows(spark, scratch):
    folder = os.path.join(scratch, "index")
    os.makedirs(folder)
    # Made-up index files: one with a carriage return, a later one revising a month.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write(" SEAS YR TOTAL ANOM\r\n DJF 2020 26.50 0.10\r\n JFM 2020 26.70 0.20\r\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("SEAS\tYR\tTOTAL\tANOM\nJFM\t2020\t26.80\t0.30\n")
    os.utime(os.path.join(folder, "a.txt"), (1_600_000_000, 1_600_000_000))
    os.utime(os.path.join(folder, "b.txt"), (1_700_000_000, 1_700_000_000))
    lines = read_text_lines(spark, folder)
    assert lines.count() == 5
    assert sorted(r.line_no for r in lines.where("file_name = 'a.txt'").collect()) == [1, 2, 3]
    months = {r.Date: r.SST for r in parse_climate_lines(lines).collect()}
    assert months == {dt.date(2020, 1, 1): 26.5, dt.date(2020, 2, 1): 26.8}


def test_json_files_to_site_rows(spark, scratch):
    folder = os.path.join(scratch, "responses")
    os.makedirs(folder)
    # Made-up responses: a good page and a truncated one.
    good = {"header": {"message": "", "code": 200},
            "data": [{"elementId": 1, "reservoir": "PEÑOL", "latitude": 6, "longitude": -75.2},
                     {"elementId": 2, "reservoir": "AGREGADO", "latitude": None, "longitude": None}]}
    with open(os.path.join(folder, "p1.json"), "w") as fh:
        json.dump(good, fh)
    with open(os.path.join(folder, "p2.json"), "w") as fh:
        fh.write('{"header": {"code": 200}, "data": [{"elementId": 3')
    responses = read_json_responses(spark, folder, "2024-05-01")
    rows = parse_site_records(responses).collect()
    assert [(r.elementId, r.reservoir, r.latitude) for r in rows] == [(1, "PEÑOL", 6.0)]
    assert [r.reason for r in invalid_responses(responses).collect()] == ["unparseable"]


def test_select_by_type_and_sort(spark):
    df = spark.createDataFrame([("a", 1, 2.0, dt.date(2020, 1, 1)), ("b", 3, None, None)],
                               "s string, i int, d double, t date")
    assert select_by_type(df).columns == ["i", "d"]
    assert select_by_type(df, ["text", "date"]).columns == ["s", "t"]
    assert [r.s for r in sort_by_score(df, "d", ["s"]).collect()] == ["a", "b"]


def test_snapshot_partitions_are_replaced_one_by_one(spark, scratch):
    path = os.path.join(scratch, "sites")
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2)], "snapshot_date date, v int")
    overwrite(first, path, ["snapshot_date"])
    replace_partitions(spark.createDataFrame([(dt.date(2024, 2, 1), 9)], "snapshot_date date, v int"), path,
                       ["snapshot_date"])
    got = sorted((r.snapshot_date, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 9)]


def test_publish_climate_and_sites(spark, sf_small, scratch):
    from caudal.plans.publish import publish_climate, publish_sites
    from caudal.sources.zones import zone_path
    climate = spark.read.parquet(publish_climate(spark, sf_small, scratch))
    assert climate.columns == ["Date", "SST", "ANOM"] and climate.count() > 0
    assert spark.read.parquet(zone_path(scratch, "quarantine", "climate_lines")).count() > 0
    sites = spark.read.parquet(publish_sites(spark, sf_small, scratch))
    assert "snapshot_date" in sites.columns and sites.count() > 0
    quarantined = spark.read.parquet(zone_path(scratch, "quarantine", "site_responses"))
    assert set(quarantined.columns) >= {"response_id", "reason", "body"}
