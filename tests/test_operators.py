"""Operators on small hand-checked series: decomposition, correlations, Granger, VIF, metrics,
quantile fences, densities and ROC points."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from caudal.operators.correlation import correlation_matrix, cross_correlation, peak_lag, rolling_correlation
from caudal.operators.decompose import decompose
from caudal.operators.evaluation import mase, regression_metrics, ridge_coefficients, roc_points
from caudal.operators.profile import box_stats, describe_numeric, iqr_outliers, kernel_density, pair_density

X = [1.0, 3.0, 2.0, 5.0, 4.0]
Y = [2.0, 1.0, 4.0, 3.0, 6.0]


def _series(spark, cols, rows, key="s1"):
    data = [(key, dt.date(2020, 1, 1) + dt.timedelta(days=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(["k string", "t date"] + [f"{c} double" for c in cols]))


def test_rolling_correlation_window_three(spark):
    df = _series(spark, ["x", "y"], list(zip(X, Y)))
    out = rolling_correlation(df, "x", ["y"], ["t"], ["k"], window=3).orderBy("t").collect()
    got = [r.r for r in out]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([-0.327327, -0.142857, -0.142857], abs=1e-6)


def test_rolling_correlation_constant_side_is_null(spark):
    df = _series(spark, ["x", "y"], list(zip([1.0, 2.0, 3.0, 4.0], [1.0, 1.0, 1.0, 2.0])))
    got = [r.r for r in rolling_correlation(df, "x", ["y"], ["t"], ["k"], window=3).orderBy("t").collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == pytest.approx(0.866025, abs=1e-6)


def test_rolling_correlation_pooled_chunks_match_keyed(spark):
    rng = np.random.default_rng(3)
    rows = list(zip(rng.normal(size=200).tolist(), rng.normal(size=200).tolist()))
    df = _series(spark, ["x", "y"], rows)
    keyed = {r.t: r.r for r in rolling_correlation(df, "x", ["y"], ["t"], ["k"], window=30).collect()}
    pooled = {r.t: r.r for r in rolling_correlation(df.drop("k"), "x", ["y"], ["t"], (), window=30,
                                                    chunk_rows=37).collect()}
    assert keyed.keys() == pooled.keys()
    for t, r in keyed.items():
        assert (r is None and pooled[t] is None) or pooled[t] == pytest.approx(r, abs=1e-9)


def test_cross_correlation_and_peak(spark):
    df = _series(spark, ["x", "y"], list(zip(X, Y)))
    ccf = cross_correlation(df, "x", ["y"], "t", ["k"])
    got = [r.ccf for r in ccf.orderBy("lag").collect()]
    assert got == pytest.approx([0.328798, 0.369898, -0.328798, -0.945294, -0.493197], abs=1e-6)
    peak = peak_lag(ccf, ["k"]).first()
    assert peak.lag == 1 and peak.ccf == pytest.approx(0.369898, abs=1e-6)


def test_cross_correlation_long_series_uses_fft_exactly(spark):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=300), rng.normal(size=300)
    df = _series(spark, ["x", "y"], list(zip(x.tolist(), y.tolist())))
    got = np.array([r.ccf for r in cross_correlation(df, "x", ["y"], "t", ["k"]).orderBy("lag").collect()])
    xc, yc = x - x.mean(), y - y.mean()
    want = np.array([np.dot(xc[k:], yc[:300 - k]) / ((300 - k) * x.std() * y.std()) for k in range(300)])
    assert np.allclose(got, want, atol=1e-10)


def test_decomposition_period_four(spark):
    values = [10, 14, 8, 12, 13, 18, 10, 15, 17, 21, 13, 20]
    df = spark.createDataFrame([(dt.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)],
                               "d date, v double")
    add = decompose(df, "d", ["v"], period=4, model="additive").orderBy("d").collect()
    trend = [r.trend for r in add]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:10] == pytest.approx([11.375, 12.25, 13, 13.625, 14.5, 15.375, 16.125, 17.125])
    assert [r.seasonal for r in add[:4]] == pytest.approx([0.359375, 4.046875, -4.015625, -0.390625])
    for r in add[2:10]:
        assert r.trend + r.seasonal + r.resid == pytest.approx(r.observed)
    mult = decompose(df, "d", ["v"], period=4, model="multiplicative").orderBy("d").collect()
    assert [r.seasonal for r in mult[:4]] == pytest.approx([1.033618, 1.281733, 0.700874, 0.983775], abs=1e-6)


def test_decomposition_gap_gives_nulls(spark):
    rows = [(dt.date(2020 + i // 12, i % 12 + 1, 1), float(i + 1)) for i in range(30) if i != 7]
    df = spark.createDataFrame(rows, "d date, v double")
    out = decompose(df, "d", ["v"], period=12).collect()
    assert all(r.trend is None and r.seasonal is None and r.resid is None for r in out)


def test_regression_metrics_and_mase(spark):
    df = spark.createDataFrame([("m", i, float(a), float(b)) for i, (a, b) in enumerate(zip(X, Y))],
                               "g string, t int, y double, p double")
    m = regression_metrics(df, "y", "p", ["g"]).first()
    assert (m.mae, m.rmse, m.r2) == (1.8, 1.84391, -0.7)
    s = mase(df, "y", "p", ["t"], ["g"]).first()
    assert s.mase == 1.02857


def test_ridge_zero_penalty_is_least_squares(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=50)
    b = rng.normal(size=50)
    y = 3 + 2 * a - b + rng.normal(scale=0.1, size=50)
    df = spark.createDataFrame(list(zip(a.tolist(), b.tolist(), y.tolist())), "a double, b double, y double")
    fit = {r.value: r for r in ridge_coefficients(df, ["a", "b"], "y", [0.0, 10.0]).collect()}
    beta = np.linalg.lstsq(np.column_stack([np.ones(50), a, b]), y, rcond=None)[0]
    assert fit[0.0].intercept == pytest.approx(beta[0], rel=1e-9)
    assert fit[0.0].coef == pytest.approx(beta[1:].tolist(), rel=1e-9)
    assert abs(fit[10.0].coef[0]) < abs(fit[0.0].coef[0])


def test_describe_and_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    d = describe_numeric(df, ["v"]).first()
    assert (d["count"], d["mean"], d["p25"], d["p50"], d["p75"]) == (5, 22.0, 2.0, 3.0, 4.0)
    assert d["std"] == pytest.approx(43.617657, abs=1e-6)
    ids = spark.createDataFrame([(i, float(v), "r") for i, v in enumerate([1, 2, 3, 4, 100])],
                                "i int, v double, g string")
    out = iqr_outliers(ids, ["v"], ["i"]).collect()
    assert [(r.i, r.value) for r in out] == [(4, 100.0)]
    box = box_stats(ids, "v", ["g"]).first()
    assert (box.q1, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == (2.0, 4.0, 1.0, 4.0, 1)


def test_correlation_matrix_reads_rows_once_and_merges_parts(spark):
    pick = np.random.default_rng(3)
    x = np.repeat([1e9, 1e9 + 50, 1e9 + 90], 40) + pick.normal(size=120)
    y = x + 20 * pick.normal(size=120)
    rows = [(float(a), None if n % 7 == 0 else float(b), 0.1 if n % 2 else None) for n, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, same double").repartition(5)
    matrix = correlation_matrix(df, ["a", "b", "same"])
    # Only the finished pairs are doubled, for both orientations.
    assert matrix._jdf.queryExecution().executedPlan().toString().count("Generate") == 1
    found = {(r.variable_1, r.variable_2): r.r for r in matrix.collect()}
    both = np.arange(120) % 7 != 0
    assert len(found) == 9 and found["a", "a"] == found["b", "b"] == 1.0
    assert found["a", "b"] == found["b", "a"] == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], rel=1e-7)
    assert all(found[pair] is None for pair in found if "same" in pair)


def test_correlation_matrix_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.3, 1.0), (4.0, None, 1.0)],
                               "a double, b double, c double")
    out = {(r.variable_1, r.variable_2): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert out[("a", "a")] == 1.0 and out[("c", "c")] is None
    assert out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])
    assert out[("a", "b")] == out[("b", "a")] and out[("a", "c")] is None


def test_pair_density_counts_sum_to_complete_rows(spark):
    df = spark.createDataFrame([(float(i), float(i % 3) if i % 4 else None) for i in range(40)], "a double, b double")
    out = pair_density(df, ["a", "b"], bins=5).collect()
    assert sum(r["count"] for r in out) == df.where("b is not null").count()
    assert max(r.bin_x for r in out) == 5


def test_kernel_density_integrates_to_one(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(size=300)], "v double")
    rows = sorted(kernel_density(df, ["v"]).collect(), key=lambda r: r.point)
    xs = np.array([r.x for r in rows])
    ys = np.array([r.density for r in rows])
    assert len(rows) == 200
    assert np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)) == pytest.approx(1.0, abs=0.01)


def test_roc_points(spark):
    df = spark.createDataFrame([("m", 0.9, True), ("m", 0.8, False), ("m", 0.8, True), ("m", 0.1, False),
                                ("n", 0.5, True)], "g string, s double, y boolean")
    rows = sorted(roc_points(df, "s", "y", ["g"]).collect(), key=lambda r: (r.threshold is not None, -(r.threshold or 0)))
    assert [(r.g, r.threshold, r.fpr, r.tpr) for r in rows] == [
        ("m", None, 0.0, 0.0), ("m", 0.9, 0.0, 0.5), ("m", 0.8, 0.5, 1.0), ("m", 0.1, 1.0, 1.0)]


def test_roc_points_bucketed_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(400), 2)
    labels = rng.random(400) < scores
    groups = np.where(rng.random(400) < 0.8, "hot", "cold")
    df = spark.createDataFrame([(str(g), float(s), bool(y)) for g, s, y in zip(groups, scores, labels)],
                               "g string, s double, y boolean")
    got = {(r.g, r.threshold): (r.fpr, r.tpr) for r in roc_points(df, "s", "y", ["g"], buckets=7).collect()}
    for g in ("hot", "cold"):
        sel = groups == g
        pos, neg = labels[sel].sum(), (~labels[sel]).sum()
        assert got[(g, None)] == (0.0, 0.0)
        for t in np.unique(scores[sel]):
            at = scores[sel] >= t
            want = ((~labels[sel] & at).sum() / neg, (labels[sel] & at).sum() / pos)
            assert got[(g, float(t))] == pytest.approx(want)
        assert len([k for k in got if k[0] == g]) == len(np.unique(scores[sel])) + 1


def test_rolling_correlation_methods_agree(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=300).round(2)
    y = np.repeat(rng.normal(size=10), 30)
    x[50] = np.nan
    rows = [(None if np.isnan(a) else float(a), float(b)) for a, b in zip(x, y)]
    df = _series(spark, ["x", "y"], rows)
    exact = {r.t: r.r for r in rolling_correlation(df, "x", ["y"], ["t"], ["k"], window=30, method="exact").collect()}
    running = {r.t: r.r for r in rolling_correlation(df, "x", ["y"], ["t"], ["k"], window=30,
                                                     method="running").collect()}
    assert exact.keys() == running.keys()
    for t, r in exact.items():
        assert (r is None) == (running[t] is None)
        if r is not None:
            assert running[t] == pytest.approx(r, abs=1e-7)


def test_group_quantiles_match_sorted_values(spark):
    from caudal.operators.quantiles import group_quantiles
    rng = np.random.default_rng(8)
    # Made-up groups: a hot group with ties and a long tail, a small one, a constant one, one without a key.
    hot = np.concatenate([rng.exponential(5.0, 3000).round(3), np.full(500, 2.0)])
    data = [("hot", float(v)) for v in hot] + [("small", float(v)) for v in [1, 2, 3, 4, 100]] + \
        [("flat", 7.0)] * 40 + [(None, 1.0), (None, 2.0), ("small", None), ("none", None)]
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    found = {r.g: (r.n, r.q) for r in group_quantiles(df, ["g"], "v", probs).collect()}
    assert found.keys() == {"hot", "small", "flat", None}
    for g, (n, q) in found.items():
        values = [v for k, v in data if k == g and v is not None]
        assert n == len(values) and q == pytest.approx(np.quantile(values, probs), rel=1e-12)
    whole = group_quantiles(df, [], "v", [0.5]).first()
    assert (whole.n, whole.q) == (3547, [np.median([v for _, v in data if v is not None])])


def test_quantiles_of_a_large_group_come_from_narrow_brackets(spark):
    from caudal.operators.quantiles import WHOLE, group_quantiles
    # Made-up values: a third are one number, so a bracket may end inside a long tie.
    values = np.random.default_rng(4).normal(size=6 * WHOLE).round(3)
    values[::3] = 0.25
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.001, 0.25, 0.5, 0.5001, 0.75, 0.9999, 1.0]
    found = group_quantiles(df, [], "v", probs).first()
    assert found.n == len(values) and found.q == pytest.approx(np.quantile(values, probs), rel=1e-12)


def test_approximate_profiles_stay_within_their_rank_error(spark):
    from caudal.operators.profile import APPROX_ACCURACY, box_stats, describe_numeric, iqr_outliers
    values = np.random.default_rng(5).exponential(size=30_000)
    df = spark.createDataFrame([(i, "g", float(v)) for i, v in enumerate(values)], "i int, g string, v double")
    box, summary = box_stats(df, "v", ["g"], approx=True).first(), describe_numeric(df, ["v"], approx=True).first()
    slack = 1 / APPROX_ACCURACY + 1 / len(values)
    for p, found in [(0.25, box.q1), (0.5, box.median), (0.75, box.q3), (0.25, summary.p25), (0.5, summary.p50), (0.75, summary.p75)]:
        assert (values < found).mean() - slack <= p <= (values <= found).mean() + slack
    above = box.q3 + 1.5 * (box.q3 - box.q1)
    assert box.outliers == (values > above).sum() and box.upper_whisker == values[values <= above].max()
    assert {r.i for r in iqr_outliers(df, ["v"], ["i"], approx=True).collect()} == set(np.flatnonzero(values > above).tolist())


def test_scaled_error_can_take_its_scale_from_the_training_series(spark):
    from caudal.operators.evaluation import mase
    schema = "k string, t int, y double, p double"
    test = spark.createDataFrame([("a", 10, 5.0, 7.0), ("a", 11, 5.0, 3.0), ("b", 10, 1.0, 2.0)], schema)
    train = spark.createDataFrame([("a", 1, 1.0, None), ("a", 2, 5.0, None), ("a", 3, None, None), ("b", 1, 1.0, None)], schema)
    assert sorted(map(tuple, mase(test, "y", "p", ["t"], ["k"], scale_from=train).collect())) == [("a", 2, 0.5), ("b", 1, None)]


def test_outliers_of_series_equal_those_of_groups_and_write_nothing(spark, monkeypatch):
    from caudal.operators import profile

    rows = [(i, ("a", "b", None)[i % 3], float(i * i % 97) * (50 if i % 40 == 0 else 1), None if i % 5 else float(i ** 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, g string, v double, w double")
    expected = profile.iqr_outliers(df, ["v", "w"], ["i", "g"], by=["g"], with_fences=True).collect()
    monkeypatch.setattr(profile, "materialize", None)
    found = profile.series_outliers(df, ["v", "w"], ["i", "g"], ["g"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected)) != []
    assert found.columns == ["i", "g", "column", "value", "lower", "upper"]


def test_reservoir_outliers_write_no_observations(spark, sf_small, monkeypatch):
    from caudal.operators import profile
    from caudal.plans.analysis import reservoir_iqr_outliers

    monkeypatch.setattr(profile, "materialize", None)
    assert reservoir_iqr_outliers(spark, sf_small).count() > 0


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    from caudal.operators import joins

    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    assert joins.spread_by_rows(spark.range(200), "id").rdd.getNumPartitions() == 20
    assert joins.spread_by_rows(spark.range(5), "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
