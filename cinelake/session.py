"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution to size shuffle partitions from
measured data, split skewed join partitions and turn small joins into
broadcasts at run time.  ``recommended_conf`` returns those settings sized for
an input volume; ``configure`` applies them to a builder.  Values already set
on the cluster (for example ``spark.checkpoint.dir``) are not overridden by
``configure`` unless given explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_conf(input_bytes: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet.

    The initial shuffle width gives about ``target_partition_mb`` per partition
    at the largest shuffle (assumed no larger than the input); adaptive
    execution then coalesces to the advisory size, so small jobs do not pay
    for the width.
    """
    partitions = max(200, input_bytes // (target_partition_mb * MB))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_mb * MB),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_mb * MB // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.parquet.filterPushdown": "true",
    }


def configure(builder: SparkSession.Builder, input_bytes: int, **overrides: str) -> SparkSession.Builder:
    """Apply :func:`recommended_conf` (and ``overrides``) to a session builder."""
    for key, value in {**recommended_conf(input_bytes), **overrides}.items():
        builder = builder.config(key, value)
    return builder
