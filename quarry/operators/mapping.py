"""Applying a per-value function to a column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_values(
    df: DataFrame,
    column: str,
    fn: Callable,
    output: str | None = None,
    python_type: T.DataType | str | None = None,
) -> DataFrame:
    """Apply ``fn`` to every value of ``column``, writing ``output`` (default: in place).

    By default ``fn`` receives a Column and returns a Column, so the work stays
    in the JVM inside generated code. Pass ``python_type`` to run a plain
    Python function instead, as an Arrow-batched UDF; NULL stays NULL.
    """
    if python_type is None:
        mapped: Column = fn(F.col(column))
    else:
        def apply(v):
            return None if v is None else fn(v)

        mapped = F.udf(apply, python_type, useArrow=True)(F.col(column))
    return df.withColumn(output or column, mapped)
