"""Resolve repeated deliveries of the same key to one current row.

``latest_per_key`` is a plain aggregation: the greatest struct of
(version columns..., remaining columns...) per key. Spark evaluates it with a
partial aggregate before the shuffle, so exact repeats and stale versions
collapse map-side and a key delivered millions of times costs one row per
input partition, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``newest_by``.

    ``newest_by`` columns are compared left to right, higher wins, NULL lowest.
    Remaining columns break any further tie, so the choice never depends on
    row order. NULL keys form their own group. Columns keep their order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in newest_by]
    packed = F.struct(*[F.col(c) for c in newest_by], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])
