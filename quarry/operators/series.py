"""Measures along keyed, ordered series (running, offset, trailing, expanding).

A ``Series`` names the partition keys and the order of one kind of series,
for example (store, product) by day. Every measure it returns is a Column over
windows that share the same partitioning, so Spark computes any combination
with one exchange and one sort.

The base window has no frame, which makes ``running_*`` RANGE frames: rows tied
on the order key share a total. Offsets and trailing means count rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


class Series:
    """Series identified by ``keys`` and ordered by ``order``."""

    def __init__(self, keys: Sequence[str], order: Sequence[ColumnOrName]):
        self.keys = list(keys)
        self.order = list(order)

    @property
    def window(self) -> WindowSpec:
        """The frameless window of this kind of series."""
        return Window.partitionBy(*self.keys).orderBy(*[_col(c) for c in self.order])

    def running_sum(self, c: ColumnOrName) -> Column:
        """Total so far, including the current row and rows tied with it."""
        frame = self.window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(_col(c)).over(frame)

    def running_max(self, c: ColumnOrName) -> Column:
        """Highest value so far, including the current row and rows tied with it."""
        frame = self.window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.max(_col(c)).over(frame)

    def lag(self, c: ColumnOrName, n: int = 1) -> Column:
        """Value ``n`` rows earlier; NULL near the start of the series."""
        return F.lag(_col(c), n).over(self.window)

    def lead(self, c: ColumnOrName, n: int = 1) -> Column:
        """Value ``n`` rows later; a negative ``n`` looks back like ``lag(-n)``."""
        return F.lead(_col(c), n).over(self.window)

    def trailing_mean(self, c: ColumnOrName, n: int, include_current: bool = False) -> Column:
        """Mean of up to ``n`` preceding rows (short frames used as they are)."""
        end = Window.currentRow if include_current else -1
        return F.avg(_col(c)).over(self.window.rowsBetween(-n, end))

    def expanding_mean(self, c: ColumnOrName, include_current: bool = False) -> Column:
        """Mean of all earlier rows, optionally including the current one."""
        end = Window.currentRow if include_current else -1
        return F.avg(_col(c)).over(self.window.rowsBetween(Window.unboundedPreceding, end))
