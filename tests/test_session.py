import contextlib
import io

from pyspark.sql import functions as F

from quarry.session import checkpoint_root, checkpointed, fresh_path, table_path


def test_paths_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert table_path(spark, "y").startswith(spark.conf.get("spark.sql.warehouse.dir"))


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(100).withColumn("twice", F.col("id") * 2)
    cut = checkpointed(df)
    assert cut.count() == 100
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cut.explain("extended")
    optimized = buf.getvalue().split("== Optimized Logical Plan ==")[1]
    assert "Range" not in optimized
