"""Intermediate tables in the session's shared checkpoint folder.

A step that is read more than once is written as Parquet and read again. That
cuts its lineage, survives lost executors, and lets later steps read only the
columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(docs: DataFrame, **helpers: Column) -> DataFrame:
    """``docs`` as one struct column ``row`` beside helper columns, so that no name of a column can clash with them."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[value.alias(name) for name, value in helpers.items()])


def running_total(rows: DataFrame, groups: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same group.

    Rows are range-partitioned by (groups, order), so a group of any size is
    spread over many tasks; only one total per range and group is ordered
    together. ``order`` must tell the rows of a group apart for a repeatable
    answer. NULL groups form one group; NULLs sort first.
    """
    ranged = rows.withColumn("_value", value).repartitionByRange(*groups, *order)
    ranged = staged(ranged.withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *groups).agg(F.sum("_value").alias("_sum"))
    offset = F.coalesce(F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*earlier)), F.lit(0))
    offsets = totals.select(
        F.col("_range").alias("_at"), offset.alias("_offset"), *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)]
    )
    within = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(*earlier)
    inside = ranged.withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col("_range") == F.col("_at"), *[F.col(g).eqNullSafe(F.col(f"_group{i}")) for i, g in enumerate(groups)]]
    return inside.join(offsets, same).select(*rows.columns, (F.col("_offset") + F.col("_inside")).alias(name))
