"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``per_label`` texts of each label: (id, label, share, text).

    ``labels`` has the id column and ``label``; repeated or NULL ids and NULL
    labels are left out. Ids are drawn by their hash, so runs agree. ``share``
    is how many labelled ids each sampled one stands for. Only ids are shuffled:
    the sample has a bounded number of rows, so it is broadcast to the texts.
    """
    known = labels.dropna(subset=[id_col, "label"]).groupBy(id_col).agg(F.min("label").alias("label"))
    counts = known.groupBy("label").agg(F.count("*").alias("_all"))
    known = known.join(F.broadcast(counts), "label")
    # Hashes are even, so the lowest ones lie under this bound; only those few are put in order in one task.
    low = (F.xxhash64(id_col) / 2.0**64 + 0.5) * F.col("_all") < 2 * per_label + 100
    order = Window.partitionBy("label").orderBy(F.xxhash64(id_col), id_col)
    drawn = known.filter(low).withColumn("_draw", F.row_number().over(order)).filter(F.col("_draw") <= per_label)
    drawn = drawn.withColumn("share", F.greatest(F.lit(1.0), F.col("_all") / per_label))
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn.select(id_col, "label", "share")), id_col)


def fold(id_col: str, folds: int) -> Column:
    """Remainder of the CRC32 of the id's text; NULL for a NULL id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
