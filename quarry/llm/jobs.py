"""The operators of this package applied to a folder of tables.

Each job takes a session and the folder that holds ``documents.parquet`` and,
where it learns, ``labels.parquet``. It covers every document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import toxic_neighbours
from quarry.llm.byte_pairs import decode_ids, encode_texts
from quarry.llm.chunk_dedup import repeated_passages
from quarry.llm.codeword_language import PER_LANGUAGE, fit_languages, identify_language
from quarry.llm.differencing import balanced_shards
from quarry.llm.line_rules import clean_lines
from quarry.llm.merkle import edited_fingerprints
from quarry.llm.mixture import mix_sources
from quarry.llm.neighbour_quality import PER_LABEL, fit_neighbours, score_quality
from quarry.llm.order_minhash import near_duplicate_classes
from quarry.llm.packing import pack
from quarry.llm.ranked_search import search
from quarry.llm.samples import fold, labelled_sample
from quarry.llm.staging import staged
from quarry.llm.toxic_neighbours import fit_toxicity, score_toxicity
from quarry.llm.whitening import whiten

GOOD_FROM = 0.3
TOXIC_FROM = 0.7
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scored(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a quality score, learned from four fifths of the labelled documents."""
    labels = _table(spark, folder, "labels").filter(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = fit_neighbours(labelled_sample(_table(spark, folder, "documents"), labels, PER_LABEL))
    return score_quality(docs, model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_scored(spark, docs, folder).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name one."""
    docs = _table(spark, folder, "documents")
    labels = docs.filter(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(labelled_sample(docs, labels, PER_LANGUAGE))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal and nearly equal documents that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled documents, with the nearest of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, staged(labelled_sample(docs, labels, toxic_neighbours.PER_LABEL), "labelled"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first cleaning of every document: its counts and whether it is kept."""
    return clean_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version, with their likeness."""
    return edited_fingerprints(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts in one shard."""
    return balanced_shards(_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_weight() -> Column:
    """A scored document's weight among those of its source: its quality score, 0.01 at least."""
    return F.greatest(F.lit(0.01), F.col("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of its source takes, good documents more often."""
    docs = quality_scored(spark, _table(spark, folder, "documents").select("doc_id", "text", "source"), folder)
    return mix_sources(docs, SOURCE_WEIGHTS, quality=mix_weight()).select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of 4096; the vocabulary file defaults to one in ``TOKENIZER_DIR``."""
    return pack(_table(spark, folder, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages, of 20 words at least, that an earlier document holds too."""
    return repeated_passages(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Byte-pair token ids of every document and the bytes they decode to, as digests.

    ``ranks`` is the vocabulary's rank file, by default one in ``TOKENIZER_DIR``.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading principal components, scaled to unit variance."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that the corpus gives away."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
