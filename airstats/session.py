"""Recommended session settings for running the jobs on a cluster.

The jobs never change session settings themselves; a deployment applies
these to its builder (or cluster defaults) once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (a hot station), and switch joins to broadcast when a side
    # turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Every hour and day is derived in UTC; pinning the zone keeps displayed
    # timestamps in UTC as well.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (boards, de-duplication) in RocksDB rather than on the
    # JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``checkpoint_dir`` should be a folder every executor can reach; jobs cut
    lineage and keep stream progress there. ``shuffle_partitions`` sizes the
    initial shuffle (adaptive execution coalesces it); a good start is the
    shuffled bytes of the largest stage divided by 128 MB.
    """
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
