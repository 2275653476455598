"""Catalog tables: create once, append by column name, scan.

The provider is a parameter. ``parquet`` works with any Spark build and
stores VARIANT columns; ``iceberg`` needs the Iceberg runtime on the classpath
and a catalog configured for it (format version 3 for VARIANT).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    provider: str = "parquet",
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS name (columns) USING provider``; running it again is a no-op."""
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {provider}"
    if location:
        ddl += f" LOCATION '{location}'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    spark.sql(ddl)


def append(df: DataFrame, name: str, provider: str = "parquet") -> None:
    """Append ``df`` to table ``name``, matching columns by name. Each call adds the rows again."""
    if provider == "iceberg":
        df.writeTo(name).append()
    else:
        df.write.mode("append").saveAsTable(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """The table's current contents."""
    return spark.table(name)


def replace_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Write ``df`` to the new folder ``location``, then point ``table`` at it.

    If the write fails, an earlier table stays as it was. Its files are kept.
    """
    spark = df.sparkSession
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.catalog.createTable(table, path=location, source="parquet")
