"""Session settings for running brokerflow jobs on a cluster.

The jobs set none of these themselves; a deployment applies them once per
session.  They turn on adaptive execution so shuffle partitions are
sized from the real data (coalesced when small, split when a hot key makes
one skewed), and cap input splits so a task's share of a large table fits in
executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the defaults to a session builder.

    ``shuffle_partitions`` is the starting count adaptive execution refines;
    a few times the number of executor cores is a good start.
    """
    for key, value in CLUSTER_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
