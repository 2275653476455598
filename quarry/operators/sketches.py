"""Approximate aggregates that merge across tasks in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count: 1% keeps a
# 5% tolerance five standard errors away, at a few kilobytes per group.
DISTINCT_RSD = 0.01


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values, as a double."""
    return F.approx_count_distinct(c, rsd).cast("double")
