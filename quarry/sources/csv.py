"""Headed CSV inputs.

Two ways to bind types: ``infer=True`` lets Spark derive them from the text
(one extra pass over the files, digit-only codes become integers), while a
declared ``schema`` binds fields by position, turning empty or unparseable
fields into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    header: bool = True,
    escape: str = '"',
) -> DataFrame:
    """Read every CSV file under ``path``.

    Leading and trailing spaces are kept, and an empty field reads as NULL.
    Quoted fields may hold commas; a quote inside one is written twice
    (RFC 4180) unless ``escape`` names another escape character.
    """
    if schema is None and not infer:
        raise ValueError("give a schema or ask for inference")
    reader = (
        spark.read.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", escape)
    )
    if schema is not None:
        # Bind by position: the header only names the columns of the file.
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
