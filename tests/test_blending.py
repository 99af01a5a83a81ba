"""Blended forecasts, inputs as known at issue, site histories and energy balances on small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from caudal import schemas
from caudal.plans import blending, datasets, sites
from caudal.plans.feeds import current_storage
from tests.compare import assert_same_rows


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def published(spark, rows):
    """Storage publications of (published, day, volume) of reservoir A in region R."""
    return spark.createDataFrame([(day(p), day(d), "A", "R", v, 9.0, v, 0.0) for p, d, v in rows], schemas.STORAGE_DAILY)


@pytest.mark.parametrize("job,sql", [
    (sites.site_history, sites.SITE_HISTORY_SQL), (datasets.regional_energy_balance, datasets.REGIONAL_ENERGY_BALANCE_SQL),
    (blending.forecast_blend, blending.FORECAST_BLEND_SQL),
    (blending.forecast_inputs_as_known, blending.FORECAST_INPUTS_AS_KNOWN_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_models_weigh_by_errors_before_the_issue(spark):
    columns = [f.name for f in schemas.VOLUME_FORECASTS.fields]

    def row(key, run, model, issued, value):
        given = {"forecast_id": key, "run_id": run, "model_name": model, "CodigoEmbalse": "A", "issued_on": day(issued),
                 "Fecha": day(issued + 2), "horizon_days": 2, "predicted_volume": value, "spill_probability": None}
        return tuple(given[c] for c in columns)

    rows = [row(1, 1, "m", 0, 11.0), row(2, 2, "n", 0, 12.0), row(3, 3, "m", 2, 20.0), row(4, 4, "n", 2, 30.0),
            row(5, 5, "m", 3, 20.0), row(6, 6, "n", 3, 30.0), row(7, 7, "n", 3, None), row(8, 6, "n", 3, 99.0)]
    forecasts = spark.createDataFrame(rows, schemas.VOLUME_FORECASTS)
    current = current_storage(published(spark, [(2, 2, 10.0), (4, 4, 1e6)]))
    found = {r.issued_on: (r.models, r.blended_volume, r.actual_volume) for r in blending.blend_forecasts(forecasts, current).collect()}
    # The first target day is day 2: an issue on day 2 has not seen it, one on day 3 has (errors 1 and 2).
    assert found == {day(0): (2, 11.5, 10.0), day(2): (2, 25.0, 1e6), day(3): (2, pytest.approx((20 + 30 / 4) / 1.25), None)}


def test_only_what_was_published_by_the_issue_counts(spark):
    storage = published(spark, [(1, 1, 5.0), (2, 2, 6.0), (4, 2, None), (6, 2, 7.0), (9, 3, 8.0)])
    issues = spark.createDataFrame([("A", day(n)) for n in (0, 1, 3, 4, 5, 6, 10)] + [("B", day(3))], "CodigoEmbalse string, issued_on date")
    found = {r.issued_on: (r.known_day, r.known_volume) for r in blending.storage_as_known(storage, issues).collect()}
    assert found == {day(1): (day(1), 5.0), day(3): (day(2), 6.0), day(4): (day(1), 5.0), day(5): (day(1), 5.0),
                     day(6): (day(2), 7.0), day(10): (day(3), 8.0)}


def test_a_version_that_returns_starts_a_new_period(spark):
    rows = [(day(0), 1, "A", 1.0, 2.0), (day(0), 1, "A", 1.0, 2.0), (day(5), 1, "B", 1.0, 2.0), (day(9), 1, "A", 1.0, 2.0),
            (day(0), 2, None, 1.0, None), (day(5), 2, None, 1.0, None)]
    df = spark.createDataFrame(rows, "snapshot_date date, elementId long, reservoir string, latitude double, longitude double")
    found = {(r.elementId, r.reservoir, r.valid_from, r.valid_to, r.snapshots) for r in sites.versions_over_time(df).collect()}
    assert found == {(1, "A", day(0), day(5), 1), (1, "B", day(5), day(9), 1), (1, "A", day(9), None, 1), (2, None, day(0), day(9), 2)}


def test_changes_in_storage_add_up_across_gaps_and_regions(spark):
    rows = [("A", 0, "N", 10.0), ("A", 1, "N", None), ("A", 40, "S", 4.0), ("A", 41, None, 99.0), ("A", 42, "S", 5.0)]
    storage = spark.createDataFrame([(c, day(d), r, v, None) for c, d, r, v in rows], "CodigoEmbalse string, Fecha date, "
                                    "RegionHidrologica string, VolumenUtilDiarioEnergia double, VertimientosEnergia double")
    inflows = spark.createDataFrame([(day(40), "S", 3.0)], "Fecha date, RegionHidrologica string, AportesHidricosEnergia double")
    found = sorted(tuple(r)[1:] for r in datasets.energy_balance(storage, inflows).collect())
    assert found == [("N", None, 0.0, None, None), ("S", 3.0, 0.0, -5.0, 8.0)]
