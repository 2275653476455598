import datetime as dt

from pyspark.sql import types as T

from quarry.operators.merge import KeyedTable, merge_in_batches
from quarry.plans import sales
from tests.compare import assert_same_rows

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("v", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])


def _table(spark, path):
    return KeyedTable(spark, path, SCHEMA, ["k"], ["ts", "v"], batch_col="batch")


def test_batches_resolve_to_newest_whatever_the_order(spark, tmp_path):
    # Versions made up for the test: a late older version, a tie on ts, a NULL value, a NULL key.
    b1 = [("a", 1, 10), ("b", 5, 10), (None, 7, 1)]
    b2 = [("a", 2, 20), ("b", None, 30), ("c", 3, 5)]
    b3 = [("a", 9, 15), ("c", 4, 5), ("c", 4, 5)]
    batches = {"1": b1, "2": b2, "3": b3}
    want = {"a": (2, 20), "b": (None, 30), "c": (4, 5), None: (7, 1)}
    for order, name in [(["1", "2", "3"], "fwd"), (["3", "1", "2"], "mixed")]:
        table = _table(spark, str(tmp_path / name))
        out = merge_in_batches(table, [(b, spark.createDataFrame(batches[b], SCHEMA)) for b in order])
        assert {r["k"]: (r["v"], r["ts"]) for r in out.collect()} == want
        assert table.merged_batches() == {"1", "2", "3"}


def test_merged_batches_are_skipped_and_remerging_changes_nothing(spark, tmp_path):
    table = _table(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    merge_in_batches(table, [("1", first)])
    # A different payload under an id already merged is not applied again.
    ignored = spark.createDataFrame([("a", 99, 99)], SCHEMA)
    out = merge_in_batches(table, [("1", ignored)])
    assert [(r["k"], r["v"]) for r in out.collect()] == [("a", 1)]
    table.merge(first, "1")
    assert [(r["k"], r["v"]) for r in table.current().collect()] == [("a", 1)]


def test_daily_upsert_resumes_after_a_stop(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    loc = str(tmp_path / "sales")
    raw = spark.read.parquet(f"{base}/store_sales.parquet")
    first_days = sales.load_days(raw)[:3] + [dt.date(2030, 1, 1)]
    sales.sales_daily_upsert(spark, base, location=loc, days=first_days)
    final = sales.sales_daily_upsert(spark, base, location=loc)
    assert_same_rows(final, sales.CURRENT_SALES_SQL, base)


def test_daily_loads_with_missing_load_time(spark, tmp_path):
    from quarry.sources.schemas import STORE_SALES

    t = dt.datetime
    # Loads made up for the test: a row without load time, a correction, an exact repeat, a late load.
    rows = [
        ("ST1", "001", dt.date(2024, 1, 1), 5, 50.0, 10, None),
        ("ST1", "001", dt.date(2024, 1, 1), 4, 40.0, 10, t(2024, 1, 1, 9)),
        ("ST1", "001", dt.date(2024, 1, 1), 6, 60.0, 10, t(2024, 1, 3, 9)),
        ("ST1", "002", dt.date(2024, 1, 2), 1, 10.0, 10, t(2024, 1, 2, 9)),
        ("ST1", "002", dt.date(2024, 1, 2), 1, 10.0, 10, t(2024, 1, 2, 9)),
        ("ST2", "001", dt.date(2024, 1, 1), None, None, None, None),
        ("ST2", "001", dt.date(2023, 12, 1), 2, 20.0, 10, t(2024, 1, 2, 8)),
    ]
    raw = spark.createDataFrame(rows, STORE_SALES)
    assert sales.load_days(raw) == [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    out = sales.merge_daily_loads(spark, raw, str(tmp_path / "loads"))
    got = sorted((r["store_code"], r["product_code"], r["sales_date"], r["sales_qty"]) for r in out.collect())
    assert got == [
        ("ST1", "001", dt.date(2024, 1, 1), 6),
        ("ST1", "002", dt.date(2024, 1, 2), 1),
        ("ST2", "001", dt.date(2023, 12, 1), 2),
        ("ST2", "001", dt.date(2024, 1, 1), None),
    ]


def test_batch_ids_with_characters_escaped_in_paths(spark, tmp_path):
    table = _table(spark, str(tmp_path / "escaped"))
    ids = ["2024-01-01 10:00", "a/b=c", "plain"]
    batches = [(b, spark.createDataFrame([(b, 1, i)], SCHEMA)) for i, b in enumerate(ids)]
    merge_in_batches(table, batches)
    assert table.merged_batches() == set(ids)


def test_compaction_copies_resolved_rows_and_keeps_the_old_folder(spark, tmp_path):
    import os

    old = _table(spark, str(tmp_path / "old"))
    rows = [("1", [("a", 1, 1), ("b", 1, 1)]), ("2", [("a", 2, 2)]), ("3", [("b", 0, 0), ("c", 5, 5)])]
    merge_in_batches(old, [(b, spark.createDataFrame(r, SCHEMA)) for b, r in rows])
    new = old.compact_to(str(tmp_path / "new"))
    want = sorted(tuple(r) for r in old.current().collect())
    assert sorted(tuple(r) for r in new.current().collect()) == want
    assert new.merged_batches() == {"1", "2", "3", "compacted"}
    assert old.merged_batches() == {"1", "2", "3"} and os.path.isdir(tmp_path / "old")
    # A batch merged before the compaction is skipped, even if its rows were to differ now.
    merge_in_batches(new, [("3", spark.createDataFrame([("c", 77, 77)], SCHEMA)), ("4", spark.createDataFrame([("a", 9, 9)], SCHEMA))])
    assert {r["k"]: r["v"] for r in new.current().collect()}["c"] == 5
    assert {r["k"]: r["v"] for r in new.current().collect()}["a"] == 9


def test_days_are_merged_without_a_job_each(spark, tmp_path):
    from quarry.sources.schemas import STORE_SALES

    # Loads made up for the test: one row on each of sixty days.
    rows = [("ST1", "001", dt.date(2024, 1, 1), i, 1.0, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i in range(60)]
    raw = spark.createDataFrame(rows, STORE_SALES)
    spark.sparkContext.setJobGroup("sixty-days", "merge sixty days")
    out = sales.merge_daily_loads(spark, raw, str(tmp_path / "days"))
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("sixty-days")) < 30
    assert [r["sales_qty"] for r in out.collect()] == [59]
    assert len(sales.sales_table(spark, str(tmp_path / "days")).merged_batches()) == 60
