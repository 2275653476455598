"""Text feeds as streams.

A feed is read from a folder (or file) of Parquet files with the streaming
file source, which is replayable: the checkpoint records which files each
micro-batch took, so a restarted query neither drops nor repeats a batch.
Three sinks: append (the Parquet file sink, exactly once through its own
commit log), complete results published after each micro-batch, and changed
rows only, merged into a keyed table. None of them deletes earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry.functions.text import split_words, words, words_with_position
from quarry.operators.merge import KeyedTable
from quarry.sources.schemas import TEXT_LINES


def read_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TEXT_LINES,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The feed under ``path`` as an unbounded table of lines.

    ``fmt`` is any streaming source format: ``parquet`` (the default, with the
    feed's declared schema), ``text`` (one ``value`` row per line), or
    ``socket`` with host and port options, which cannot be replayed. File
    formats replay from the checkpoint.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt not in ("text", "socket"):
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Stateless: one row per word of every line."""
    return words(lines, text_col)


def stream_words_with_position(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Stateless: one row per word with its line id and position in the line."""
    return words_with_position(lines, id_col, text_col)


def running_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Stateful: an all-time count per word, kept in the checkpointed state store."""
    counts = stream_words(lines, text_col).groupBy("word").count()
    return counts.withColumnRenamed("count", "word_count")


def hourly_feed_counts(lines: DataFrame) -> DataFrame:
    """Stateful: lines and words per feed and hour of sending, each line id counted once.

    The state remembers every line id for good, since a copy may arrive at any
    time later, and holds one row per feed and hour.
    """
    once = lines.dropDuplicates(["line_id"])
    into_hour = F.make_dt_interval(mins=F.minute("sent_at"), secs=F.date_part(F.lit("SECOND"), "sent_at"))
    return once.groupBy("feed", (F.col("sent_at") - into_hour).alias("sent_hour")).agg(
        F.count("*").alias("line_count"), F.sum(F.size(split_words("value"))).alias("word_count")
    )


EPOCH_COL = "epoch"


def write_complete(
    result: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """After each micro-batch, publish the complete result under ``table_path``.

    File sinks cannot take complete output, so ``foreachBatch`` writes each
    batch's complete result to a new folder and then records it in a sibling
    folder, ``<table_path>_published``; readers take the newest recorded one
    (``read_complete``). A batch replayed after a restart is written again to a
    folder of its own, whatever an earlier attempt left; nothing is deleted.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{EPOCH_COL}-{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{table_path}/{folder}")
        record = batch.sparkSession.range(1, numPartitions=1).select(F.lit(batch_id).cast("long").alias(EPOCH_COL), F.lit(folder).alias("folder"))
        record.write.mode("append").parquet(f"{table_path}_published")

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_complete(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete result written by ``write_complete``.

    Before the first micro-batch there is none; with ``schema`` that reads as
    an empty table.
    """
    try:
        published = spark.read.schema(f"{EPOCH_COL} long, folder string").parquet(f"{table_path}_published")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    newest = published.agg(F.max(F.struct(EPOCH_COL, "folder")).alias("newest")).first()["newest"]
    return spark.read.parquet(f"{table_path}/{newest['folder']}")


def merge_updates(
    result: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """After each micro-batch, merge only the rows that changed into a keyed table.

    In update mode a stateful aggregation emits just the keys whose value
    changed in the batch; each batch is committed to ``table`` as its own
    batch with the batch id as version, so the table resolves to the newest
    value per key. Output per batch grows with the changes, not with the
    whole result, which suits large key spaces such as a vocabulary. A batch
    replayed after a restart only adds exact repeats, which resolve away.
    """
    version = table.newest_by[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn(version, F.lit(batch_id).cast("long")), f"{batch_id:020d}")

    table.create_if_absent()
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_rows(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of a stateless stream into a keyed table whose own columns tell versions apart.

    Versions may come in any order, and merging a batch again after a restart
    changes nothing.
    """
    table.create_if_absent()
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: table.merge(batch, f"{batch_id:020d}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def append_to_table(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every micro-batch to the Parquet table at ``table_path``, exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
