"""Word counts over the text feed, in one batch pass.

Words are the pieces of each line split at every single space, so case and
punctuation are kept and doubled, leading or trailing spaces (and empty
lines) give empty-text words, which count like any other. Every stored line
counts, including lines delivered twice. These batch jobs give the same
answer as the streaming word count in ``quarry.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words, words
from quarry.operators.ranking import top_k
from quarry.operators.sketches import approx_distinct
from quarry.sources.tables import read_table


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per distinct word with its number of occurrences.

    Counting is partial on every task before the shuffle, so the most common
    words are merged as one row per task.
    """
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word in the text lines."""
    return count_words(read_table(spark, base_dir, "text_lines"))


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words; ties by word in code point order."""
    counts = batch_word_count(spark, base_dir)
    return top_k(counts, k, [F.col("word_count").desc(), F.col("word").asc()])


def distinct_word_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog, no exact distinct pass) and the exact word total."""
    all_words = words(read_table(spark, base_dir, "text_lines"))
    return all_words.agg(approx_distinct("word").alias("distinct_estimate"), F.count(F.lit(1)).alias("word_total"))


def text_feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery quality per feed: lines as stored, distinct line ids, repeated deliveries, empty lines, words."""
    lines = read_table(spark, base_dir, "text_lines")
    per_line = lines.select(
        "feed", "line_id", (F.col("value") == "").alias("empty"), F.size(split_words("value")).alias("words")
    )
    summary = per_line.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_line_ids"),
        F.count_if("empty").alias("empty_lines"),
        F.sum("words").alias("words"),
    )
    return summary.select(
        "feed", "lines", "distinct_line_ids",
        (F.col("lines") - F.col("distinct_line_ids")).alias("repeated_deliveries"),
        "empty_lines", "words",
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
_WORDS_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM text_lines"

BATCH_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS word_count FROM ({_WORDS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"""
WITH c AS ({BATCH_WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS position,
       word, word_count
FROM c ORDER BY position LIMIT 20
"""

TEXT_FEED_SUMMARY_SQL = """
SELECT feed, COUNT(*) AS lines, COUNT(DISTINCT line_id) AS distinct_line_ids,
       COUNT(*) - COUNT(DISTINCT line_id) AS repeated_deliveries,
       COUNT(*) FILTER (WHERE value = '') AS empty_lines,
       CAST(SUM(len(string_split(value, ' '))) AS BIGINT) AS words
FROM text_lines GROUP BY feed
"""
