"""Whole-table orderings without funnelling every row through one task.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table to a
single partition. The operators here get the same answers in a distributed way:

* ``ordered_prefix`` turns a table of distinct values with weights into
  "weight of all strictly earlier values". Values are range-partitioned into
  ordered buckets; each bucket is summed in its own task, and only the
  per-bucket totals (one row per bucket) are ordered together.
* ``global_rank`` is SQL ``RANK()`` over the whole table: it counts rows per
  distinct value, so a value shared by a third of all rows becomes one row
  before any ordering, then joins the ranks back.
* ``positions`` numbers rows 1..n in a total order with ties broken
  arbitrarily, using a range-partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in the low 33 bits


def ordered_prefix(
    values: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    descending: bool = False,
    nulls_first: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<w>_before`` = sum of ``w`` over all rows whose value comes strictly earlier.

    ``values`` must hold each value of ``value_col`` at most once (NULL
    included). Any orderable type works; NULL and NaN sort as Spark orders
    them. The values are range-partitioned in that order into ordered buckets, as
    many as the session's shuffle partitions or ``buckets``, and checkpointed, so bucket numbers stay fixed for the
    in-bucket sums, the bucket totals and the final join.
    """
    v = F.col(value_col)
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    ranged = values.repartitionByRange(*([buckets] if buckets else []), order).withColumn("_bucket", F.spark_partition_id())
    bucketed = checkpointed(ranged)
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for w in weight_cols:
        bucketed = bucketed.withColumn(f"_{w}_in", F.coalesce(F.sum(w).over(inside), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(w).alias(f"_{w}_tot") for w in weight_cols])
    # One row per bucket: ordering them on one task is cheap and bounded.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_{w}_tot").over(earlier), F.lit(0)).alias(f"_{w}_off") for w in weight_cols]
    )
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *values.columns, *[(F.col(f"_{w}_off") + F.col(f"_{w}_in")).alias(f"{w}_before") for w in weight_cols]
    )


def global_rank(
    df: DataFrame,
    order_col: str,
    rank_col: str = "rank",
    descending: bool = False,
    nulls_first: bool | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``RANK() OVER (ORDER BY order_col)`` over the whole table, as an int column.

    Rank is 1 plus the number of rows strictly earlier; ties share a rank and
    leave a gap. NULLs sort first ascending and last descending unless told
    otherwise, and all NULLs share one rank.
    """
    if nulls_first is None:
        nulls_first = not descending
    counts = df.groupBy(order_col).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = ordered_prefix(counts, order_col, ["_rows"], descending, nulls_first, buckets)
    ranks = ranked.select(
        F.col(order_col).alias("_rank_key"), (F.col("_rows_before") + 1).cast("int").alias(rank_col)
    )
    # One row per distinct value; adaptive execution broadcasts it when it is small.
    joined = df.join(ranks, F.col(order_col).eqNullSafe(F.col("_rank_key")))
    return joined.drop("_rank_key")


def positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n by ``order`` (restarting within each ``keys`` group).

    Rows tied on ``order`` get distinct, arbitrary positions. The sort is
    range-partitioned on (keys, order, per-row tie-breaker), so even a group
    or a tied value holding a third of all rows is spread over many tasks.
    The sorted rows are checkpointed before offsets are computed, so every
    later read sees the same layout. Offsets come from a small table with one
    row per (sorted partition, group).
    """
    keys = list(keys)
    tagged = df.withColumn("_tb", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order, F.col("_tb"))
    ordered = checkpointed(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    pieces = ordered.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = (
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        if keys
        else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = pieces.select(
        F.col("_part").alias("_opart"),
        *[F.col(k).alias(f"_okey{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    # One row per (sorted partition, group): adaptive execution broadcasts it while it is small.
    cond = [F.col("_part") == F.col("_opart")] + [F.col(k).eqNullSafe(F.col(f"_okey{i}")) for i, k in enumerate(keys)]
    numbered = ordered.join(offsets, cond)
    pos = (F.col("_off") + F.col("_local") - F.col("_first") + 1).alias(position_col)
    return numbered.select(pos, *df.columns)


def top_k(df: DataFrame, k: int, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 as an int column.

    ``order`` should be total (end with a unique tie-breaker) for a stable
    answer. Spark plans ``orderBy().limit()`` as a per-partition top-k followed
    by a merge of k rows per partition, so nothing sorts the whole table.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position_col, *df.columns)
