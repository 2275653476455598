"""Parquet tables laid out as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name``'s Parquet file under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """The table's file as a one-alternative glob, for sources that take only folders or globs."""
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    Known tables are read against their declared schema so a drifted delivery
    fails at planning time instead of mid-job; unknown tables use the file schema.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name) if declared else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
