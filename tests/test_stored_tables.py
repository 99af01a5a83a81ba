"""Stored current tables, the changes that publications bring, and tables published together."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caudal.plans import current, publish
from caudal.plans.feeds import STORAGE_KEY, current_storage
from caudal.sources.releases import Release, read_released
from caudal.sources.stored import read_stored, upsert
from tests.compare import assert_same_rows

FEED = ("FechaPublicacion date, Fecha date, CodigoEmbalse string, RegionHidrologica string, VolumenUtilDiarioEnergia double, "
        "CapacidadUtilEnergia double, VolumenTotalEnergia double, VertimientosEnergia double")


def feed(spark, rows):
    """Publications of (publication day, day, code, volume), days given as month and day of 2024."""
    return spark.createDataFrame([(dt.date(2024, *p), dt.date(2024, *d), c, "R", v, 9.0, v, 0.0) for p, d, c, v in rows], FEED)


FIRST = [((1, 2), (1, 1), "A", 1.0), ((1, 2), (1, 1), "B", 2.0), ((2, 2), (2, 1), "A", 3.0), ((2, 2), (2, 1), "B", None)]
LATER = [((3, 2), (3, 1), "A", 4.0), ((3, 2), (2, 1), "A", 5.0), ((3, 2), (2, 1), "B", None), ((3, 3), (2, 1), "A", 6.0)]
SINCE = dt.date(2024, 2, 28)


def state(path):
    """Every file of a table with its time of change."""
    return {(folder, name): os.stat(f"{folder}/{name}").st_mtime_ns for folder, _, names in os.walk(path) for name in names
            if name.endswith(".parquet")}


def test_publications_change_only_what_they_revise(spark, scratch):
    path, rows = f"{scratch}/table", feed(spark, FIRST + LATER)
    expected = [(dt.date(2024, 2, 1), "A", "revised", 3.0, 6.0), (dt.date(2024, 3, 1), "A", "new", None, 4.0)]
    states = []
    for _ in range(2):
        changes = current.apply_storage_publications(rows, path, SINCE)
        assert sorted((r.Fecha, r.CodigoEmbalse, r.change, r.previous_volume, r.VolumenUtilDiarioEnergia)
                      for r in changes.collect()) == expected
        stored = read_stored(spark, path).select(*current.STORAGE_CURRENT_COLUMNS)
        assert stored.exceptAll(current_storage(rows)).isEmpty() and current_storage(rows).exceptAll(stored).isEmpty()
        states.append(state(path))
    assert states[0] == states[1]


def test_a_table_left_behind_takes_in_what_it_missed(spark, scratch):
    path = f"{scratch}/table"
    current.apply_storage_publications(feed(spark, FIRST[:2]), path, dt.date(2024, 1, 15))
    changes = current.apply_storage_publications(feed(spark, FIRST + LATER), path, SINCE)
    assert sorted(r.change for r in changes.collect()) == ["new", "revised"]
    assert read_stored(spark, path).count() == 5


def test_a_merge_rewrites_only_months_that_change(spark, scratch):
    path, order = f"{scratch}/table", current.STORAGE_ORDER
    rows = current_storage(feed(spark, FIRST))
    assert upsert(rows, path, STORAGE_KEY, order, "Fecha") == ["2024-01", "2024-02"]
    january = {k: v for k, v in state(path).items() if "2024-01" in k[0]}
    assert upsert(current_storage(feed(spark, LATER)), path, STORAGE_KEY, order, "Fecha") == ["2024-02", "2024-03"]
    assert january == {k: v for k, v in state(path).items() if "2024-01" in k[0]}
    # An earlier publication never replaces a later one.
    assert upsert(rows, path, STORAGE_KEY, order, "Fecha") == []


def test_change_feed_matches_reference(spark, sf_mid):
    assert_same_rows(current.storage_change_feed(spark, sf_mid), sf_mid, current.STORAGE_CHANGE_FEED_SQL)


def test_a_failed_run_leaves_the_published_tables(spark, scratch):
    first = Release(spark, scratch)
    first.write(spark.range(3), "cleansed", "numbers")
    with pytest.raises(FileNotFoundError):
        read_released(spark, scratch, "cleansed", "numbers")
    assert [tuple(r) for r in first.publish().collect()] == [("cleansed", "numbers", 3)]
    second = Release(spark, scratch)
    second.write(spark.range(5), "cleansed", "numbers")
    with pytest.raises(Exception, match="made to fail"):
        second.write(spark.range(1).select(F.raise_error(F.lit("made to fail"))), "cleansed", "others")
    assert read_released(spark, scratch, "cleansed", "numbers").count() == 3
    second.publish()
    assert read_released(spark, scratch, "cleansed", "numbers").count() == 5


def test_full_refresh_publishes_the_same_tables_again(spark, sf_small):
    for _ in range(2):
        assert_same_rows(publish.full_refresh(spark, sf_small), sf_small, publish.FULL_REFRESH_SQL)
