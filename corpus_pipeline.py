"""Prepare a training corpus: from raw documents to packed token sequences.

``run`` applies the stages in order to ``documents.parquet`` in a folder. Each
stage gets all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jobs
from quarry.llm.chunk_dedup import drop_repeated_passages
from quarry.llm.mixture import mixed_documents
from quarry.llm.order_minhash import drop_near_duplicates
from quarry.llm.packing import pack
from quarry.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return jobs.quality_scored(spark, docs, folder).filter(F.col("score") >= jobs.GOOD_FROM).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents of which nothing is left."""
    cut = drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.filter("n_chars > 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents, good ones more often, until each source has its share."""
    rated = jobs.quality_scored(spark, docs.select("doc_id", "text", "source"), folder)
    return mixed_documents(docs, jobs.SOURCE_WEIGHTS, rated=rated, quality=jobs.mix_weight())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 4096 tokens."""
    return pack(docs, jobs.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeated),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
