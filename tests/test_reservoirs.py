"""Per-reservoir forecasts, normals and levels on small cases with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from caudal.plans import reservoirs

STORAGE = ("Fecha date, CodigoEmbalse string, FechaPublicacion date, RegionHidrologica string, VolumenUtilDiarioEnergia double, "
           "CapacidadUtilEnergia double, VolumenTotalEnergia double, VertimientosEnergia double")


def day(n, start=dt.date(2024, 11, 1)):
    return start + dt.timedelta(n)


def storage(spark, rows):
    """Rows of (day, code, usable volume, capacity)."""
    return spark.createDataFrame([(d, c, d, "R", v, cap, v, 0.0) for d, c, v, cap in rows], STORAGE)


def test_backtest_equals_a_plain_solve_per_reservoir(spark):
    pick = np.random.default_rng(1)
    rows = [(day(n), code, float(1e8 + 1e6 * pick.normal()), float(pick.normal()))
            for code in "AB" for n in range(120) if n % 11 and not (code == "B" and 40 < n < 60)]
    # C never changes, D moves with the anomaly, E has no day a week later.
    rows += [(day(n), "C", 5.0, float(n % 3)) for n in range(100)] + [(day(n), "D", 2.0 * (n % 5), float(n % 5)) for n in range(100)]
    rows += [(day(n), "E", 1.0 + n, 0.5) for n in range(3)]
    series = spark.createDataFrame(rows, "Fecha date, CodigoEmbalse string, VolumenUtilDiarioEnergia double, ANOM double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in reservoirs.backtest_forecasts(series, [1, 7]).collect()}
    expected = {}
    for code in "ABCDE":
        own = {d: (v, a) for d, c, v, a in rows if c == code}
        early = [own[d][0] for d in sorted(own) if d < reservoirs.SPLIT_DAY]
        scale = np.abs(np.diff(early)).mean() if len(early) > 1 else 0
        for h in (1, 7):
            pairs = [(*own[d], own[d + dt.timedelta(h)][0], d + dt.timedelta(h) < reservoirs.SPLIT_DAY)
                     for d in own if d + dt.timedelta(h) in own]
            if not pairs:
                continue
            v, a, later = (np.array([p[i] for p in pairs]) for i in range(3))
            train = np.array([p[3] for p in pairs])
            x = np.column_stack([np.ones(len(v)), (v - v.mean()) / (v.std() or 1), a])
            full = np.linalg.matrix_rank(x[train], tol=1e-6) == 3
            fit = x @ np.linalg.lstsq(x[train], later[train], rcond=None)[0]
            test = ~train
            mae = np.abs(later - fit)[test].mean() if full and test.any() else None
            naive = np.abs(later - v)[test].mean() if test.any() else None
            expected[code, h] = (train.sum(), test.sum(), mae, naive, mae / scale if mae is not None and scale else None)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == tuple(None if v is None else pytest.approx(v, rel=1e-6) for v in values), key


def test_later_storage_never_changes_an_issued_forecast(spark):
    pick = np.random.default_rng(2)
    volumes = 100 + pick.normal(size=60)
    rows = [(day(n), "A", float(volumes[n]), 200.0) for n in range(60)] + [(day(59), "NEW", 1.0, 2.0)]
    months = [(dt.date(2024, 11, 1), 26.0, 0.4), (dt.date(2024, 12, 1), 27.0, 0.9), (dt.date(2025, 1, 1), 27.0, 9.0)]
    monthly = spark.createDataFrame(months, "Date date, SST double, ANOM double")
    found = reservoirs.forecast_volumes(storage(spark, rows), monthly, day(49), [1, 3]).collect()
    changed = [(d, c, v * 7 if d > day(49) else v, cap) for d, c, v, cap in rows]
    assert found == reservoirs.forecast_volumes(storage(spark, changed), monthly, day(49), [1, 3]).collect()
    anomaly = np.array([0.4 if day(n) < dt.date(2024, 12, 1) else 0.9 for n in range(50)])
    for row in found:
        h = row.horizon_days
        x = np.column_stack([np.ones(50), volumes[:50], anomaly])
        fit = np.linalg.lstsq(x[:50 - h], volumes[h:50], rcond=None)[0]
        assert (row.CodigoEmbalse, row.issued_on, row.Fecha) == ("A", day(49), day(49 + h))
        assert row.predicted_volume == pytest.approx(x[49] @ fit)
    new = reservoirs.forecast_volumes(storage(spark, rows), monthly, day(59), [1]).where("CodigoEmbalse = 'NEW'").first()
    assert new.predicted_volume is None


def test_normals_come_from_earlier_years_alone(spark):
    rows = [(dt.date(2020, 5, 1), "A", 10.0, 1.0), (dt.date(2020, 5, 2), "A", 20.0, 1.0), (dt.date(2021, 5, 9), "A", 60.0, 1.0),
            (dt.date(2021, 6, 1), "A", 5.0, 1.0), (dt.date(2022, 5, 1), "A", None, 1.0), (dt.date(2023, 5, 1), "A", 1.0, 1.0)]
    found = {r.Fecha: (r.normal, r.anomaly) for r in reservoirs.anomaly_scores(storage(spark, rows)).collect()}
    assert [found[d] for d, *_ in rows] == [(None, None), (None, None), (15.0, 45.0), (None, None), (30.0, None), (30.0, -29.0)]
    earlier = reservoirs.anomaly_scores(storage(spark, rows[:3])).collect()
    assert all(found[r.Fecha] == (r.normal, r.anomaly) for r in earlier)


def test_levels_take_the_first_entry_and_miss_quietly(spark):
    # Made-up master data: a repeated entry, a missing one, a missing month and a record without any list.
    body = """{"header": {"code": 200}, "data": [
        {"elementId": 1, "reservoir": "ONE", "latitude": 1, "probabilisticLevelList": [
            {"variableName": "NEP", "january": 1, "march": 0.25}, {"variableName": "NEP", "january": 0.9}]},
        {"elementId": 2, "reservoir": "TWO", "latitude": 2.5}]}"""
    when = dt.datetime(2024, 1, 1)
    responses = spark.createDataFrame([(1, when.date(), 1, when, 200, body)], "response_id long, snapshot_date date, page int, "
                                      "fetched_at timestamp, http_status int, body string")
    levels = reservoirs.monthly_levels(responses)
    found = {(r.reservoir, r.Mes): (r.nep, r.npv) for r in levels.collect()}
    assert len(found) == 24
    assert [found["ONE", m] for m in (1, 2, 3)] == [(1.0, None), (None, None), (0.25, None)]
    assert found["TWO", 1] == (None, None)
    days = storage(spark, [(dt.date(2024, 1, 5), "A", 5.0, 10.0), (dt.date(2024, 3, 5), "A", 5.0, 10.0),
                           (dt.date(2024, 1, 5), "B", 5.0, 10.0), (dt.date(2024, 1, 6), "A", 5.0, 0.0)])
    of_code = levels.where("reservoir = 'ONE'").selectExpr("'A' AS CodigoEmbalse", "Mes", "nep", "npv")
    status = {(r.CodigoEmbalse, r.Fecha.month): tuple(r)[2:] for r in reservoirs.level_status(days, of_code).collect()}
    assert status == {("A", 1): (0.5, 1.0, None, True, None), ("A", 3): (0.5, 0.25, None, False, None),
                      ("B", 1): (0.5, None, None, None, None)}


def test_forecasts_sort_each_series_once(spark):
    columns = "Fecha date, CodigoEmbalse string, VolumenUtilDiarioEnergia double, ANOM double"
    backtest = reservoirs.backtest_forecasts(spark.createDataFrame([(day(0), "A", 1.0, 1.0)], columns), [1, 7, 14])
    monthly = spark.createDataFrame([(day(0), 26.0, 0.4)], "Date date, SST double, ANOM double")
    issued = reservoirs.forecast_volumes(storage(spark, [(day(0), "A", 1.0, 1.0)]), monthly, day(0), [1, 7, 14])
    for forecasts in (backtest, issued):
        plan = forecasts._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [CodigoEmbalse") == 1


def test_a_longer_feed_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(reservoirs, "TASK_ROWS", 50)
    rows = [(day(n), f"C{code}", float(n), 9.0) for code in range(100) for n in range(20)]
    storage(spark, rows).write.parquet(f"{scratch}/storage_daily.parquet")
    tasks = reservoirs.reservoir_anomaly_scores(spark, scratch).rdd.glom().map(len).collect()
    assert len(tasks) == 40 and sum(tasks) == len(rows) and max(tasks) <= 200
