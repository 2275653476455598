"""Jobs that stopped halfway take up their work again without losing or repeating rows."""

import os
import shutil

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from quarry.ml import classify
from quarry.plans import sales
from quarry.sources.catalog import replace_table
from quarry.streaming import lines


def _rows(df):
    return sorted(map(str, df.collect()))


def _some_days(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/store_sales.parquet")
    return raw, sales.load_days(raw)[:4]


def test_daily_merge_repeats_a_day_that_was_published_in_part(spark, data_root, tmp_path):
    raw, days = _some_days(spark, data_root)
    whole = _rows(sales.merge_daily_loads(spark, raw, str(tmp_path / "whole"), days))
    stopped = str(tmp_path / "stopped")
    sales.merge_daily_loads(spark, raw, stopped, days[:2])
    part = sales.stage_by_load_day(raw, days[2:3]).limit(3).drop("staged_day").withColumn("load_day", F.lit(sales.batch_of_day(days[2])))
    part.write.mode("append").partitionBy("load_day").parquet(stopped)  # published, but not recorded
    assert _rows(sales.merge_daily_loads(spark, raw, stopped, days)) == whole


def test_a_merge_reads_only_the_folder_of_its_day(spark, data_root):
    raw, days = _some_days(spark, data_root)
    staged = sales.stage_by_load_day(raw, days)
    one = staged.filter(F.col("staged_day") == sales.batch_of_day(days[1]))
    assert "PartitionFilters: [isnotnull(staged_day" in one._jdf.queryExecution().toString()


def test_word_count_restarts_when_the_last_commit_was_not_recorded(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    spark.createDataFrame([(1, "a b a")], "line_id long, value string").write.parquet(source)

    def run():
        stream = spark.readStream.schema("line_id long, value string").parquet(source)
        lines.write_complete(lines.running_word_counts(stream), out, checkpoint).awaitTermination()
        return _rows(lines.read_complete(spark, out))

    first = run()
    copy = str(tmp_path / "copy")
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    shutil.copytree(checkpoint, copy, ignore=shutil.ignore_patterns(".*.crc"))
    shutil.copytree(checkpoint, str(tmp_path / "replay"), ignore=lambda d, names: [n for n in names if d.endswith("commits") and n.strip(".").split(".")[0] == str(last)])
    checkpoint = str(tmp_path / "replay")
    assert run() == first


def test_a_failed_rerun_leaves_the_earlier_table(spark, tmp_path):
    replace_table(spark.range(3), "kept_table", str(tmp_path / "one"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), "kept_table", str(tmp_path / "two"))
    assert spark.table("kept_table").count() == 3
    assert replace_table(spark.range(5), "kept_table", str(tmp_path / "three")).count() == 5


def test_a_fit_that_does_not_converge_raises(spark):
    rows = spark.range(200).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    with pytest.raises(RuntimeError, match="did not converge"):
        classify.fit(Pipeline(stages=[classify.assemble(["x"]), classify.logistic("y", max_iter=1)]), rows)
