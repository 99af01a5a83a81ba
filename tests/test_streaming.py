"""Storage ingestion stream: batches in any order, replays and restarts give the batch table."""

from __future__ import annotations

import datetime as dt
import os

from caudal import schemas
from caudal.plans.feeds import current_storage
from caudal.streaming import ingest

D = dt.date


def _rows():
    # Made-up publications: a revision, an exact repeat, a NaN measure, a subtotal code.
    return [
        (D(2024, 1, 2), D(2024, 1, 1), "E1", "NORTE", 10.0, 20.0, 30.0, 0.0),
        (D(2024, 1, 9), D(2024, 1, 1), "E1", "NORTE", 11.0, 20.0, 30.0, 0.0),
        (D(2024, 1, 9), D(2024, 1, 1), "E1", "NORTE", 11.0, 20.0, 30.0, 0.0),
        (D(2024, 1, 3), D(2024, 1, 2), "E1", None, float("nan"), 20.0, 31.0, 1.0),
        (D(2024, 1, 3), D(2024, 1, 2), "E2", "SUR", 5.0, 9.0, 12.0, 0.0),
        (D(2024, 1, 3), D(2024, 1, 2), "AGREGADO_X", "SUR", 99.0, 99.0, 99.0, 0.0),
        (D(2024, 1, 1), D(2024, 1, 3), "E2", "SUR", 6.0, 9.0, 12.0, 0.0),
    ]


def test_stream_equals_batch_after_restart(spark, scratch):
    df = spark.createDataFrame(_rows(), schemas.STORAGE_DAILY)
    landing = os.path.join(scratch, "landing")
    base = os.path.join(scratch, "zones")
    # Land the newest publication first, then the rest after a restart.
    df.where("FechaPublicacion = date'2024-01-09'").write.mode("append").parquet(landing)
    ingest.storage_stream(spark, landing, base)
    df.where("FechaPublicacion <> date'2024-01-09'").write.mode("append").parquet(landing)
    ingest.storage_stream(spark, landing, base)
    ingest.storage_stream(spark, landing, base)
    got = ingest.read_current_storage(spark, os.path.join(base, "current", "storage_log"))
    want = current_storage(df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where("CodigoEmbalse = 'E1' and Fecha = date'2024-01-01'").first().VolumenUtilDiarioEnergia == 11.0
    quarantined = spark.read.parquet(os.path.join(base, "quarantine", "storage_stream"))
    assert sorted(r.reason for r in quarantined.collect()) == ["nan_measure", "published_before_day"]


def test_compacted_log_reads_the_same(spark, scratch):
    df = spark.createDataFrame(_rows(), schemas.STORAGE_DAILY)
    landing = os.path.join(scratch, "landing")
    base = os.path.join(scratch, "zones")
    df.write.mode("append").parquet(landing)
    ingest.storage_stream(spark, landing, base, max_files_per_trigger=1)
    log = os.path.join(base, "current", "storage_log")
    compacted = ingest.compact_log(spark, log, os.path.join(scratch, "compacted"))
    before = ingest.read_current_storage(spark, log)
    after = ingest.read_current_storage(spark, compacted)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
