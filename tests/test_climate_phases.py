"""Climate episodes and what storage and inflow do in them, on small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from caudal.plans import climate_phases
from tests.compare import assert_same_rows


def months(spark, values, year=2000):
    """A monthly index from January on; a missing value leaves the month out."""
    rows = [(dt.date(year + i // 12, i % 12 + 1, 1), 27.0, v) for i, v in enumerate(values) if v != "missing"]
    return spark.createDataFrame(rows, "Date date, SST double, ANOM double")


def episodes(df):
    return sorted(tuple(r) for r in climate_phases.find_episodes(df).collect())


def test_runs_of_five_months_count_and_shorter_ones_do_not(spark):
    warm = months(spark, [0.5, 0.6, 0.9, 0.9, 0.5, 0.4, -0.5, -0.5, -2.0, -0.5, 0.0, 0.7, 0.7])
    assert episodes(warm) == [("warm", dt.date(2000, 1, 1), dt.date(2000, 5, 1), 5, 0.9, dt.date(2000, 3, 1))]


def test_gaps_and_turns_end_a_run_and_the_last_one_may_be_open(spark):
    broken = [0.5] * 3 + ["missing"] + [0.5] * 3 + [None] + [0.6] * 2 + [-0.5] * 4 + [-0.8] * 2
    assert episodes(months(spark, broken)) == [
        ("cold", dt.date(2000, 11, 1), dt.date(2001, 4, 1), 6, -0.8, dt.date(2001, 3, 1))]
    assert episodes(months(spark, [])) == []


def test_response_per_phase_with_missing_sides_and_zero_divisors(spark):
    phases = climate_phases.phase_of_months(months(spark, [1.0] * 5 + [0.0]))
    assert {r.month.month: r.phase for r in phases.collect()} == {**dict.fromkeys(range(1, 6), "warm"), 6: "neutral"}
    warm, neutral, outside = dt.date(2000, 2, 9), dt.date(2000, 6, 9), dt.date(2001, 1, 1)
    storage = spark.createDataFrame(
        [(warm, "N", 5.0, 10.0, 1.0), (warm, "N", 1.0, None, 0.0), (warm, "N", 1.0, 10.0, None), (warm, None, 9.0, 9.0, 9.0),
         (outside, "N", 9.0, 9.0, 9.0), (neutral, "S", 1.0, 0.0, None)],
        "Fecha date, RegionHidrologica string, VolumenUtilDiarioEnergia double, CapacidadUtilEnergia double, VertimientosEnergia double")
    inflows = spark.createDataFrame([(warm, "N", 3.0, 2.0), (warm, "N", 5.0, None), (neutral, "N", 1.0, 0.0)],
                                    "Fecha date, RegionHidrologica string, AportesHidricosEnergia double, MediaHistoricaEnergia double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in climate_phases.phase_response(storage, inflows, phases).collect()}
    assert found == {("N", "warm"): (3, 0.3, 0.5, 2, 1.5), ("N", "neutral"): (0, None, None, 1, None),
                     ("S", "neutral"): (1, None, None, 0, None)}


@pytest.mark.parametrize("job,sql", [(climate_phases.climate_episodes, climate_phases.CLIMATE_EPISODES_SQL),
                                     (climate_phases.climate_phase_response, climate_phases.CLIMATE_PHASE_RESPONSE_SQL)],
                         ids=["episodes", "response"])
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)
