"""Where jobs keep intermediate and output data.

Jobs that cut lineage or write stores use the shared folder the cluster
names in ``spark.checkpoint.dir``: every executor can reach it, so work
survives the loss of an executor. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the context, else from ``spark.checkpoint.dir``. When neither
    is set, a local session gets a folder under its SQL warehouse; on a
    cluster that could be one machine's own disk, so it is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, stored under the checkpoint folder, without their lineage.

    They are computed once and kept as Parquet; a checkpoint would run its last
    stage a second time and keep every row at its full width.
    """
    path = fresh_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
