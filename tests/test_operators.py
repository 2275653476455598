from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.joins import equi_join
from quarry.operators.mapping import map_values
from quarry.operators.profile import describe, null_counts
from quarry.operators.ranking import global_rank, positions, top_k
from quarry.operators.series import Series
from quarry.operators.versions import latest_per_key


def test_join_keeps_inner_semantics(spark):
    # Keys made up for the test: a repeated key, a NULL key and an unmatched key.
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, x int")
    right = spark.createDataFrame([("a", "p"), ("a", "q"), (None, "r"), ("c", "s")], "k string, y string")
    rows = sorted(tuple(r) for r in equi_join(left, right, "k").collect())
    assert rows == [("a", 1, "p"), ("a", 1, "q"), ("a", 2, "p"), ("a", 2, "q")]
    empty = right.filter(F.lit(False))
    assert equi_join(left, empty, "k").count() == 0


def test_rank_and_positions_on_ties_and_nulls(spark):
    # Values made up for the test: ties, NULLs and a value shared by most rows.
    vals = [None, 3, 1, 3, None, 2] + [5] * 20
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    asc = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=4).collect()}
    assert asc[0] == asc[4] == 1 and asc[2] == 3 and asc[5] == 4 and asc[1] == asc[3] == 5 and asc[6] == 7
    desc = {r["id"]: r["r"] for r in global_rank(df, "v", "r", descending=True, buckets=4).collect()}
    assert desc[6] == 1 and desc[1] == 21 and desc[5] == 23 and desc[2] == 24 and desc[0] == 25
    pos = positions(df, [F.col("v").asc_nulls_first()])
    got = sorted((r["position"], r["v"]) for r in pos.collect())
    assert [p for p, _ in got] == list(range(1, 27))
    assert [v for _, v in got] == [None, None, 1, 2, 3, 3] + [5] * 20
    keyed = positions(df.withColumn("g", F.col("id") % 2), [F.col("v").asc_nulls_first()], keys=["g"])
    for g in (0, 1):
        ps = sorted(r["position"] for r in keyed.filter(F.col("g") == g).collect())
        assert ps == list(range(1, 14))


def test_top_k_is_total_and_bounded(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", None)], "k string, n int")
    out = top_k(df, 3, [F.col("n").desc_nulls_last(), F.col("k")]).collect()
    assert [(r["position"], r["k"]) for r in out] == [(1, "a"), (2, "b"), (3, "c")]


def test_latest_per_key_prefers_newest_then_higher_non_null(spark):
    # Versions made up for the test.
    rows = [("k", 1, None), ("k", 1, 5), ("k", 0, 9), ("j", None, 1), ("j", None, 1)]
    df = spark.createDataFrame(rows, "key string, ver int, val int")
    got = {r["key"]: (r["ver"], r["val"]) for r in latest_per_key(df, ["key"], ["ver", "val"]).collect()}
    assert got == {"k": (1, 5), "j": (None, 1)}


def test_series_frames_on_gaps_ties_and_nulls(spark):
    rows = [("s", 1, 10), ("s", 2, None), ("s", 4, 30), ("s", 4, 50), ("t", 1, None)]
    df = spark.createDataFrame(rows, "k string, d int, q int")
    s = Series(["k"], ["d"])
    out = df.select(
        "k", "d", "q", s.running_sum("q").alias("rs"), s.lag("q").alias("lag"), s.lead("q", -1).alias("lead_back")
    ).collect()
    by = {(r["k"], r["d"], r["q"]): r for r in out}
    assert by[("s", 4, 30)]["rs"] == by[("s", 4, 50)]["rs"] == 90
    assert by[("s", 2, None)]["rs"] == 10 and by[("t", 1, None)]["rs"] is None
    assert all(r["lag"] == r["lead_back"] for r in out)


def test_profile_and_null_counts_on_nan_and_empty(spark):
    # Values made up for the test: NaN next to NULL, and an all-NULL column.
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (None, None)], "x double, y double")
    nulls = null_counts(df).first()
    assert (nulls["x"], nulls["y"]) == (1, 3)
    stats = {r["column_name"]: r for r in describe(df).collect()}
    assert stats["y"]["value_count"] == 0 and stats["y"]["mean"] is None and stats["y"]["stddev"] is None
    assert stats["x"]["value_count"] == 2


def test_map_values_column_and_python(spark):
    df = spark.createDataFrame([(1,), (None,), (4,)], "q int")
    jvm = [r["d"] for r in map_values(df, "q", lambda c: c * 2, output="d").collect()]
    py = [r["d"] for r in map_values(df, "q", lambda v: v * 2, output="d", python_type="int").collect()]
    assert jvm == py == [2, None, 8]


def test_rank_orders_nan_above_numbers(spark):
    rows = [(1, 1.0), (2, float("nan")), (3, 5.0), (4, None), (5, float("nan"))]
    df = spark.createDataFrame(rows, "id int, v double")
    want = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy("v")).alias("r")).collect()}
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=2).collect()}
    assert got == want
    want_desc = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r")).collect()}
    got_desc = {r["id"]: r["r"] for r in global_rank(df, "v", "r", descending=True, buckets=2).collect()}
    assert got_desc == want_desc


def test_rank_on_text_and_dates(spark):
    import datetime as dt

    # Values made up for the test: text with a NULL and ties, dates with a tie.
    df = spark.createDataFrame(
        [(1, "b", dt.date(2024, 1, 2)), (2, None, dt.date(2024, 1, 1)), (3, "a", dt.date(2024, 1, 2)),
         (4, "b", None), (5, "é", dt.date(2023, 5, 5))],
        "id int, t string, d date",
    )
    for col in ("t", "d"):
        for desc in (False, True):
            w = Window.orderBy(F.col(col).desc() if desc else F.col(col).asc())
            want = {r["id"]: r["r"] for r in df.select("id", F.rank().over(w).alias("r")).collect()}
            got = {r["id"]: r["r"] for r in global_rank(df, col, "r", descending=desc, buckets=3).collect()}
            assert got == want, (col, desc)


def test_csv_quotes_commas_and_positions(spark, tmp_path):
    from quarry.sources.csv import read_csv

    # A delivery made up for the test: quoted comma, doubled quote, blank and bad numbers, renamed header.
    (tmp_path / "d.csv").write_text(
        'name,count,note\n"Smith, J",3,"said ""hi"""\nplain,,x\n  spaced ,oops,\n'
    )
    declared = "who string, n int, note string"
    rows = read_csv(spark, str(tmp_path), schema=spark.createDataFrame([], declared).schema).collect()
    assert [tuple(r) for r in rows] == [("Smith, J", 3, 'said "hi"'), ("plain", None, "x"), ("  spaced ", None, None)]
    inferred = read_csv(spark, str(tmp_path), infer=True)
    assert inferred.columns == ["name", "count", "note"]


def test_cache_is_filled_inside_the_block_and_released_after(spark):
    from quarry.operators.cache import cached

    def partitions_in_memory():
        return sum(info.numCachedPartitions() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    before = partitions_in_memory()
    with cached(spark.range(0, 1000, 1, 3).selectExpr("id * 7 AS seventh")) as rows:
        assert rows.count() == 1000
        assert partitions_in_memory() == before + 3
        assert "InMemoryTableScan" in rows.filter("seventh > 7")._jdf.queryExecution().toString()
    assert partitions_in_memory() == before
