"""Session settings for running the jobs over very large inputs.

The jobs never change session settings themselves; a deployment applies
these (or its own) when it builds the session, for example::

    builder = SparkSession.builder
    for key, value in cluster_settings(executors=1000, cores_per_executor=4).items():
        builder = builder.config(key, value)
"""

from __future__ import annotations

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 2**20
# Input split size for file scans (one Parquet row-group stripe is typical).
MAX_PARTITION_BYTES = 256 * 2**20


def cluster_settings(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for very large inputs on the given cluster.

    - Adaptive execution re-plans joins (broadcast when a side measures
      small), coalesces small shuffle partitions and splits skewed ones.
    - Shuffles have three waves of the cluster's task slots. More partitions
      would only make their blocks, and the state stores of streams, tiny;
      adaptive execution coalesces small partitions and splits skewed ones.
    - Broadcasts stay behind Spark's measured size threshold (the default
      10 MiB is kept on purpose).
    - Streaming state lives in RocksDB so large state (such as the dedup
      seen-set) spills to local disk instead of the JVM heap.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = 3 * slots
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
