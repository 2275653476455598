"""The streaming jobs over the text feed ``text_lines``.

Each job runs its query until every available line is processed (an
``availableNow`` trigger) and returns the sink's contents. Called again with
the same ``location`` it restarts from its checkpoint and processes only what
arrived since; without one it starts a fresh query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.operators.merge import KeyedTable
from quarry.session import fresh_path
from quarry.sources.tables import table_glob
from quarry.streaming import lines as s
from quarry.streaming.sessions import SESSIONS, changed_sessions


def _location(spark: SparkSession, location: str | None, label: str) -> str:
    return (location or fresh_path(spark, f"streams/{label}")).rstrip("/")


FEED_HOURS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("sent_hour", T.TimestampNTZType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def stream_feed_hours(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines and words per feed and hour of sending, current after each micro-batch.

    A line counts once however often it is delivered, and in its own hour however
    late. Only hours that changed are written.
    """
    root = _location(spark, location, "feed_hours")
    lines = s.read_lines(spark, source or table_glob(base_dir, "text_lines"), max_files_per_trigger=max_files_per_trigger)
    table = KeyedTable(spark, f"{root}/table", FEED_HOURS, ["feed", "sent_hour"], ["epoch"])
    s.merge_updates(s.hourly_feed_counts(lines), table, f"{root}/checkpoint").awaitTermination()
    return table.current().drop("epoch")


EVENTS = "event_id long, ts timestamp_ntz, user_id long"
SESSION_GAP = dt.timedelta(hours=6)


def stream_event_sessions(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessions of every user's events, which end after six silent hours, current after each micro-batch."""
    root = _location(spark, location, "event_sessions")
    schema = T.StructType.fromDDL(EVENTS)
    events = s.read_lines(spark, source or table_glob(base_dir, "events"), schema, max_files_per_trigger=max_files_per_trigger)
    stored = T.StructType([*T.StructType.fromDDL(SESSIONS), T.StructField("epoch", T.LongType())])
    table = KeyedTable(spark, f"{root}/table", stored, ["user_id", "session_start"], ["epoch"])
    s.merge_updates(changed_sessions(events, SESSION_GAP), table, f"{root}/checkpoint").awaitTermination()
    return table.current().filter("event_count > 0").drop("epoch")


WORD_COUNTS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def stream_word_count(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, output: str = "complete",
) -> DataFrame:
    """The streaming job: an all-time count per word, kept in checkpointed state.

    With ``output="complete"`` the full counts are published after each
    micro-batch; with ``output="update"`` only the words whose count changed
    are merged into a keyed table, which scales with the changes instead of
    the vocabulary. Both read back as the complete counts.
    """
    root = _location(spark, location, "word_count")
    lines = s.read_lines(spark, source or table_glob(base_dir, "text_lines"),
                         max_files_per_trigger=max_files_per_trigger)
    counts = s.running_word_counts(lines)
    if output == "update":
        table = KeyedTable(spark, f"{root}/table", WORD_COUNTS, ["word"], ["epoch"])
        s.merge_updates(counts, table, f"{root}/checkpoint").awaitTermination()
        return table.current().select("word", "word_count")
    if output != "complete":
        raise ValueError("output must be 'complete' or 'update'")
    query = s.write_complete(counts, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return s.read_complete(spark, f"{root}/table", counts.schema)


def stream_tokens(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines turned into words with line id and position, appended to a table without state."""
    root = _location(spark, location, "tokens")
    lines = s.read_lines(spark, source or table_glob(base_dir, "text_lines"),
                         max_files_per_trigger=max_files_per_trigger)
    query = s.append_to_table(s.stream_words_with_position(lines), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_line_ingest(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed landed as a table, each micro-batch appended exactly once across restarts."""
    root = _location(spark, location, "lines")
    lines = s.read_lines(spark, source or table_glob(base_dir, "text_lines"),
                         max_files_per_trigger=max_files_per_trigger)
    query = s.append_to_table(lines, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_word_count_updates(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """The streaming word count with update output: only changed counts are written per micro-batch.

    Reads back as the complete counts, the same answer as ``stream_word_count``.
    """
    return stream_word_count(spark, base_dir, location=location, output="update")


# Reference SQL (DuckDB dialect) over the raw table, used to check the job.
STREAM_FEED_HOURS_SQL = """
WITH once AS (SELECT DISTINCT line_id, feed, sent_at, value FROM text_lines)
SELECT feed, CAST(date_trunc('hour', sent_at) AS TIMESTAMP) AS sent_hour, COUNT(*) AS line_count,
       CAST(SUM(length(value) - length(replace(value, ' ', '')) + 1) AS BIGINT) AS word_count
FROM once GROUP BY 1, 2
"""

STREAM_EVENT_SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER w < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS first
           FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT user_id, ts, SUM(first) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM marked)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS event_count
FROM numbered GROUP BY user_id, number
"""
