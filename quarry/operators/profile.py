"""Column profiles computed in a single aggregation pass.

Every statistic of every column is one aggregate of the same ``agg`` call, so
Spark reads the table once, aggregates partially on each task and merges one
row per task. The wide result is then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column.

    NULLs are skipped; ``stddev`` is NULL with fewer than two values and all
    statistics but the count are NULL for a column with no value. Statistics
    are typed doubles, unlike ``DataFrame.describe`` which returns text.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}_n"),
            F.avg(x).alias(f"c{i}_mean"),
            F.stddev_samp(x).alias(f"c{i}_sd"),
            F.min(x).alias(f"c{i}_min"),
            F.max(x).alias(f"c{i}_max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}_n").alias("value_count"),
            F.col(f"c{i}_mean").alias("mean"),
            F.col(f"c{i}_sd").alias("stddev"),
            F.col(f"c{i}_min").alias("min_value"),
            F.col(f"c{i}_max").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with the number of NULLs in each column (NaN is a value)."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.05) -> DataFrame:
    """``describe`` plus row count, NULL count and an approximate distinct count per column.

    The distinct counts are HyperLogLog sketches with relative error ``rsd``;
    the sketch buffer grows with 1/rsd^2, so a tight ``rsd`` over many columns
    makes the aggregation slow.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}_n"),
            F.count_if(F.col(c).isNull()).alias(f"c{i}_nulls"),
            F.avg(x).alias(f"c{i}_mean"),
            F.stddev_samp(x).alias(f"c{i}_sd"),
            F.min(x).alias(f"c{i}_min"),
            F.max(x).alias(f"c{i}_max"),
            F.approx_count_distinct(F.col(c), rsd).alias(f"c{i}_distinct"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("row_count"),
            F.col(f"c{i}_n").alias("value_count"),
            F.col(f"c{i}_nulls").alias("null_count"),
            F.col(f"c{i}_distinct").alias("approx_distinct"),
            F.col(f"c{i}_mean").alias("mean"),
            F.col(f"c{i}_sd").alias("stddev"),
            F.col(f"c{i}_min").alias("min_value"),
            F.col(f"c{i}_max").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))
