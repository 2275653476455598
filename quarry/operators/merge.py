"""Keyed tables on plain Parquet, merged one batch at a time (merge on read).

Parquet has no MERGE statement, so a keyed table is kept as a folder of
batches: each batch is appended into its own partition ``<batch_col>=<batch id>``
by one job, or by moving in files written before. Only then is the batch id recorded in a
sibling folder, ``<location>_merged``. A run that stops while a batch is being
published leaves no record, so the next run merges that batch again. Nothing is
ever deleted; merging a batch again only adds exact repeats of rows already
stored, which the resolution below collapses, so it changes nothing.

Reading the table resolves it: one row per key, the newest by the version
columns. That resolution is a plain aggregation that collapses stale versions
and repeats on each task before the shuffle, so readers pay one shuffle and a
daily commit writes only that day's rows instead of rewriting old data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.operators.versions import latest_per_key


class KeyedTable:
    """A Parquet table with one current row per ``key``, newest by ``newest_by``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: T.StructType,
        key: Sequence[str],
        newest_by: Sequence[str],
        batch_col: str = "merged_batch",
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.batch_col = batch_col
        self.stored_schema = T.StructType([*schema.fields, T.StructField(batch_col, T.StringType())])

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(self.location)

    def exists(self) -> bool:
        """True when the table folder exists and carries the table's schema."""
        try:
            self._stored().limit(0).collect()
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        """Create the empty table folder unless it exists."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.stored_schema)
            empty.write.mode("ignore").partitionBy(self.batch_col).parquet(self.location)

    @cached_property
    def _files(self):
        """Hadoop's path class and the table's file system, looked up once and not for every batch."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path, path(self.location).getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _records(self) -> str:
        """The folder with one empty entry per merged batch."""
        return f"{self.location}_merged"

    def merged_batches(self) -> set[str]:
        """Ids of the batches recorded as merged."""
        path, files = self._files
        if not files.exists(path(self._records)):
            return set()
        return {unquote(status.getPath().getName()) for status in files.listStatus(path(self._records))}

    def merge(self, batch: DataFrame | str, batch_id: str) -> None:
        """Append ``batch`` (the table's columns) as batch ``batch_id``, then record it as merged.

        In place of rows ``batch`` may be a folder that this run wrote with
        ``partitionBy(<a column of batch ids>)`` on the table's file system. Its files
        are moved into the table, which takes no job. Without such a folder the batch has no rows.
        """
        if isinstance(batch, str):
            self._move_in(batch)
        else:
            rows = batch.select(*self.schema.fieldNames()).withColumn(self.batch_col, F.lit(batch_id))
            rows.write.mode("append").partitionBy(self.batch_col).parquet(self.location)
        self._record(batch_id)

    def _move_in(self, folder: str) -> None:
        path, files = self._files
        source = path(folder)
        if not files.exists(source):
            return
        target = path(self.location, f"{self.batch_col}={source.getName().split('=', 1)[1]}")
        moves = [(source, target)]
        if files.exists(target):  # left by a run that stopped before it recorded the batch
            moves = [(status.getPath(), path(target, status.getPath().getName())) for status in files.listStatus(source)]
        for old, new in moves:
            if not files.rename(old, new):
                raise OSError(f"could not move {old} to {new}")

    def _record(self, batch_id: str) -> None:
        path, files = self._files
        # An empty folder: on a local disk a new file would start a process to set its permissions.
        files.mkdirs(path(self._records, quote(batch_id, safe="")))

    def compact_to(self, location: str, batch_id: str = "compacted") -> KeyedTable:
        """Write the resolved table as a single batch at a new ``location`` and return that table.

        Reads of the new table resolve one row per key instead of every
        committed batch. The old folder is left as it is; callers switch to
        the returned table for later merges; merges stay correct in any order
        because rows resolve by version, not by batch id. The new table also
        records the batches that the rows came from, so none is merged again.
        Records are copied last: a compaction that stops early leaves a table
        that merges those batches once more, which changes nothing.
        """
        held = self.merged_batches()
        target = KeyedTable(self.spark, location, self.schema, self.key, self.newest_by, self.batch_col)
        target.create_if_absent()
        target.merge(self.current(), batch_id)
        for merged in sorted(held):
            target._record(merged)
        return target

    def current(self) -> DataFrame:
        """The table as of the last commit: one row per key, newest version."""
        return latest_per_key(self._stored().drop(self.batch_col), self.key, self.newest_by)


def merge_in_batches(table: KeyedTable, batches: Iterable[tuple[str, DataFrame | str]]) -> DataFrame:
    """Create ``table`` if absent, then merge every batch not yet merged, in the given order.

    ``batches`` yields ``(batch id, rows)``; rows are only planned for the
    batches that still need merging. Rows may be a written folder, see ``KeyedTable.merge``.
    """
    table.create_if_absent()
    done = table.merged_batches()
    for batch_id, rows in batches:
        if batch_id not in done:
            table.merge(rows, batch_id)
    return table.current()
