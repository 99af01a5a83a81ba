"""Property tests: the latest-version reduce is a merge (any batches, any order, replays),
fills are idempotent and never cross series, and decompositions rebuild the series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caudal.operators.decompose import decompose
from caudal.operators.fill import backward_fill, forward_fill
from caudal.operators.latest import latest_by_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

value = st.one_of(st.none(), st.integers(-3, 3).map(float))
publication = st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 4), value, value)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "day int, code int, pub int, a double, b double")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=st.lists(publication, min_size=1, max_size=25), cut=st.integers(0, 25), seed=st.integers(0, 9))
def test_latest_by_key_is_a_merge(spark, rows, cut, seed):
    def reduce(df):
        return latest_by_key(df, ["day", "code"], ["pub", "a", "b"])

    whole = reduce(_frame(spark, rows))
    first, second = rows[:cut], rows[cut:]
    parts = [reduce(_frame(spark, p)) for p in (second, first, first) if p]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    assert _rows(reduce(merged)) == _rows(whole)
    assert _rows(reduce(_frame(spark, rows).repartition(3, "pub"))) == _rows(whole)


series_rows = st.lists(st.tuples(st.integers(0, 1), value), min_size=1, max_size=20)


@SETTINGS
@given(rows=series_rows)
def test_fills_are_idempotent_and_stay_in_series(spark, rows):
    data = [(k, t, v) for t, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, t int, v double")
    once = forward_fill(df, ["v"], ["t"], ["k"])
    assert _rows(forward_fill(once, ["v"], ["t"], ["k"])) == _rows(once)
    back = backward_fill(df, ["v"], ["t"], ["k"])
    assert _rows(backward_fill(back, ["v"], ["t"], ["k"])) == _rows(back)
    for k in (0, 1):
        values = [v for kk, _, v in sorted(data, key=lambda r: r[1]) if kk == k]
        filled = [r.v for r in once.where(f"k = {k}").orderBy("t").collect()]
        last = None
        for v, f in zip(values, filled):
            last = v if v is not None else last
            assert f == last


@SETTINGS
@given(values=st.lists(st.integers(1, 50).map(float), min_size=24, max_size=40))
def test_additive_components_rebuild_the_series(spark, values):
    rows = [(dt.date(2000 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "d date, v double")
    for r in decompose(df, "d", ["v"], period=12).collect():
        if r.trend is not None:
            assert abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-9
    mult = decompose(df, "d", ["v"], period=12, model="multiplicative").collect()
    for r in mult:
        if r.trend is not None:
            assert abs(r.trend * r.seasonal * r.resid - r.observed) < 1e-9 * max(1.0, r.observed)
