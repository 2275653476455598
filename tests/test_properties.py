"""Operators against brute-force Python on random small tables (NULLs, ties, repeats included)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.ml.metrics import roc_auc
from quarry.operators.ranking import global_rank, positions
from quarry.operators.series import Series
from quarry.operators.versions import latest_per_key

SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)

small_int = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
keys = st.sampled_from(["a", "b", "c"])


def _rows(draw_rows):
    return [(i, *r) for i, r in enumerate(draw_rows)]


@SETTINGS
@given(st.lists(st.tuples(keys, small_int, small_int), min_size=1, max_size=30))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, ver int, val int")
    got = {r["k"]: (r["ver"], r["val"]) for r in latest_per_key(df, ["k"], ["ver", "val"]).collect()}

    def rank(v):
        return (v is not None, v if v is not None else 0)

    want = {}
    for k, ver, val in rows:
        if k not in want or (rank(ver), rank(val)) > (rank(want[k][0]), rank(want[k][1])):
            want[k] = (ver, val)
    assert got == want


@SETTINGS
@given(st.lists(small_int, min_size=1, max_size=40), st.booleans(), st.integers(min_value=1, max_value=6))
def test_global_rank_matches_brute_force(spark, values, descending, buckets):
    df = spark.createDataFrame(_rows([(v,) for v in values]), "id int, v int")
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", descending=descending, buckets=buckets).collect()}

    def key(v):
        if v is None:
            return (1, 0) if descending else (-1, 0)
        return (0, -v if descending else v)

    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if key(w) < key(v))


@SETTINGS
@given(st.lists(st.tuples(keys, small_int), min_size=1, max_size=40))
def test_positions_within_keys_are_dense_and_ordered(spark, rows):
    df = spark.createDataFrame(_rows(rows), "id int, k string, v int")
    out = positions(df, [F.col("v").asc_nulls_first()], keys=["k"]).collect()
    for k in {r[0] for r in rows}:
        mine = sorted((r["position"], r["v"]) for r in out if r["k"] == k)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
        vs = [v for _, v in mine]
        assert vs == sorted(vs, key=lambda v: (v is not None, v if v is not None else 0))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 5), small_int), min_size=1, max_size=30))
def test_trailing_mean_matches_brute_force(spark, rows):
    # Unique order per key (day, then id) so both paths see the same sequence.
    df = spark.createDataFrame(_rows(rows), "id int, k string, day int, v int")
    order = [F.col("day"), F.col("id")]
    window = {r["id"]: r["m"] for r in df.withColumn("m", Series(["k"], order).trailing_mean("v", 3)).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((day, i, v) for i, (kk, day, v) in enumerate(rows) if kk == k)
        for j, (_, i, _) in enumerate(seq):
            prev = [v for _, _, v in seq[max(0, j - 3):j] if v is not None]
            want = sum(prev) / len(prev) if prev else None
            for got in (window[i],):
                assert (got is None and want is None) or math.isclose(got, want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 1)), min_size=1, max_size=40))
def test_auc_matches_pair_count(spark, rows):
    df = spark.createDataFrame(rows, "s int, y int")
    got = roc_auc(df, "s", "y").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    if pos and neg:
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert math.isclose(got["auc"], wins / (len(pos) * len(neg)))
    else:
        assert got["auc"] is None
