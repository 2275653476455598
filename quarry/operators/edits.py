"""Join texts that are a few typing errors apart, without comparing all pairs.

Two texts within two edits of each other become equal when at most two characters
are left out of each. So every text is listed under the hashes of what remains
when none, one or two of its characters are left out, and only texts that share
a hash are compared. No pair within two edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def remainders(text: Column) -> Column:
    """Hashes of ``text`` and of what remains without any one or two of its characters.

    Their number grows with the square of the length, which suits names and other short texts.
    """
    size = F.length(text)

    def without(i: Column, j: Column) -> Column:
        between = F.substring(text, i + 1, F.greatest(j - i - 1, F.lit(0)))
        return F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), between, F.substring(text, j + 1, size)))

    fewer = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(size > 0, fewer).otherwise(F.array().cast("array<long>"))))


def pairs_within_two_edits(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Distinct pairs (``left``, ``right``, ``edits``) of texts in ``column`` of both tables at most two edits apart.

    An edit inserts, deletes or replaces one character. NULLs match nothing.

    The lists of hashes are many times the size of the texts, which Spark's estimate
    doesn't see. So they are always joined by a shuffle and never broadcast.
    """
    a, b = (
        table.select(F.col(column).alias(side)).dropna().distinct().select(side, F.explode(remainders(F.col(side))).alias("remainder"))
        for table, side in ((left, "left"), (right, "right"))
    )
    met = a.hint("merge").join(b, "remainder").select("left", "right").distinct()
    edits = F.levenshtein("left", "right", MOST_EDITS)
    return met.withColumn("edits", edits).filter(F.col("edits") >= 0)
