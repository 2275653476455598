"""Keeping a table in executor memory while several queries reuse it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and release it afterwards.

    The first action inside the block fills the cache; later ones read from it.
    Blocks that do not fit in memory spill to local disk instead of being
    recomputed.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
