"""Spark SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Name each DataFrame in ``views`` as a temporary view, then run ``text``.

    A view of the same name is replaced. ``args`` binds named parameters
    (``:name`` in the text), so values never need quoting into the SQL.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)
