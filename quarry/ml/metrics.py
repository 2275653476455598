"""Exact area under the ROC curve, computed with DataFrame aggregations.

AUC is the share of (positive, negative) pairs in which the positive scores
higher, ties counting one half. Rows are first counted per distinct score
(positives and negatives), then each score needs only the number of
negatives scoring strictly lower, a prefix sum over the ordered distinct
scores. No pair is ever formed and no single task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_prefix


def roc_auc(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """One row: ``positives``, ``negatives`` and exact ``auc`` (NULL when a class is missing).

    ``label`` is 1 for positives and 0 for negatives.
    """
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    per_score = df.select(s.cast("double").alias("score"), y.alias("label")).groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    prefixed = ordered_prefix(per_score, "score", ["neg"])
    wins = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg").cast("double"))
    totals = prefixed.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(pairs > 0, F.col("_wins") / pairs)
    return totals.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )
