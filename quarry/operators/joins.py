"""Equi-joins, with the strategy left to Spark.

The planner broadcasts a side whose estimated bytes are under
``spark.sql.autoBroadcastJoinThreshold``; adaptive execution re-plans with
measured sizes and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``on`` columns. NULL keys never match; repeated keys multiply."""
    return left.join(right, on, how)
