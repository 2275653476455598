"""Where jobs keep the files they write.

Checkpoints, stream state and staged files go under the session's checkpoint
directory (``spark.checkpoint.dir``), finished tables under its warehouse
folder (``spark.sql.warehouse.dir``). On a cluster every executor must reach
both. A session without a checkpoint directory gets one in the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's checkpoints and job output."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for a finished table, under the warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the checkpoint folder and cut its lineage.

    Later reads see exactly these rows even if executors are lost, and no
    longer depend on caches or inputs that are about to change.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
