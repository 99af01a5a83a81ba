"""Site resolution and the feature tables against DuckDB, plus small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from caudal.operators.features import min_max_scale, one_hot
from caudal.operators.fill import backward_fill, forward_fill
from caudal.plans import features, sites
from tests.compare import assert_same_rows

CASES = [
    (sites.ingest_site_snapshots, sites.INGEST_SITE_SNAPSHOTS_SQL),
    (sites.validate_site_responses, sites.VALIDATE_SITE_RESPONSES_SQL),
    (sites.site_snapshot_as_of, sites.SITE_SNAPSHOT_AS_OF_SQL),
    (sites.resolve_site_codes, sites.RESOLVE_SITE_CODES_SQL),
    (sites.unresolved_site_labels, sites.UNRESOLVED_SITE_LABELS_SQL),
    (features.fill_inflow_gaps, features.FILL_INFLOW_GAPS_SQL),
    (features.detail_features, features.DETAIL_FEATURES_SQL),
    (features.regional_features, features.REGIONAL_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_scaled_detail(spark, sf_small):
    from caudal.plans.features import DETAIL_FEATURES_SCALED_SQL, detail_features_scaled
    df = detail_features_scaled(spark, sf_small)
    assert_same_rows(df, sf_small, DETAIL_FEATURES_SCALED_SQL)


def test_scaled_regional(spark, sf_small):
    from caudal.plans.features import REGIONAL_FEATURES_SCALED_SQL, regional_features_scaled
    assert_same_rows(regional_features_scaled(spark, sf_small), sf_small, REGIONAL_FEATURES_SCALED_SQL)


def test_fills(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])], "t int, v double")
    f = [r.v for r in forward_fill(df, ["v"], ["t"]).orderBy("t").collect()]
    b = [r.v for r in backward_fill(df, ["v"], ["t"]).orderBy("t").collect()]
    assert f == [None, 1.0, 1.0, 3.0, 3.0]
    assert b == [1.0, 1.0, 3.0, 3.0, None]
    again = forward_fill(forward_fill(df, ["v"], ["t"]), ["v"], ["t"])
    assert [r.v for r in again.orderBy("t").collect()] == f


def test_one_hot_and_scaling(spark):
    df = spark.createDataFrame([(0, "b", 2.0), (1, None, 4.0), (2, "a", None), (3, "a", 6.0)],
                               "i int, r string, x double")
    rows = one_hot(df, "r").orderBy("i").collect()
    assert [(r.r_a, r.r_b) for r in rows] == [(0, 1), (0, 0), (1, 0), (1, 0)]
    scaled = [r.x for r in min_max_scale(df, ["x"]).orderBy("i").collect()]
    assert scaled == [0.0, 0.5, None, 1.0]
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [r.x for r in min_max_scale(const, ["x"]).collect()] == [0.0, 0.0]


def test_normalize_key(spark):
    from caudal.functions import normalize_key, normalize_text
    # Made-up labels with spaces, accents and case differences.
    words = ["PEÑOL", "EL QUIMBO", "Urrá", None, "Ångström", "São  Tomé"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(normalize_key("w")).collect()]
    assert got == [normalize_text(w) for w in words]
    assert got[:4] == ["PENOL", "ELQUIMBO", "Urra", None]


def test_snapshot_as_of_without_match(spark):
    rows = [(dt.date(2024, 1, 1), 1, "A", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "snapshot_date date, elementId long, reservoir string, latitude double, "
                                     "longitude double")
    assert sites.snapshot_as_of(df, "2023-12-31").count() == 0
    assert sites.snapshot_as_of(df, "2024-01-01").count() == 1


def test_regression_equals_sweep_without_penalty(spark, sf_small):
    from caudal.plans import models
    reg = {r.split: (r.rows, r.r2, r.mase) for r in models.storage_volume_regression(spark, sf_small).collect()}
    sweep = {r.split: (r.rows, r.r2, r.mase) for r in
             models.regressor_parameter_sweep(spark, sf_small).where("value = 0").collect()}
    assert reg.keys() == {"train", "test"} == sweep.keys()
    for split in reg:
        assert reg[split][0] == sweep[split][0]
        assert reg[split][1] == pytest.approx(sweep[split][1], abs=2e-5)
        assert reg[split][2] == pytest.approx(sweep[split][2], abs=2e-5)


def test_normalize_key_takes_composed_characters_apart(spark):
    from caudal.functions import normalize_key, normalize_text
    words = ["한강 댐", "각é", "\u09cb\u0995\u09cc", "\U0001d15e x", "", "한" * 50, None]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    assert [r[0] for r in df.orderBy("i").select(normalize_key("w")).collect()] == [normalize_text(w) for w in words]
