"""Session settings the jobs are designed for.

The jobs rely on adaptive execution: broadcast joins chosen from measured
sizes, shuffle partitions coalesced to a target size and skewed join
partitions split. ``session_conf`` sizes the initial shuffle partitions and
file splits from the input volume so each task handles about
``target_partition_bytes`` whatever the scale.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def session_conf(
    input_bytes: int,
    cores: int,
    target_partition_bytes: int = 128 * MIB,
    broadcast_bytes: int = 64 * MIB,
) -> dict[str, str]:
    """Spark settings for reading ``input_bytes`` of drop data on ``cores`` cores.

    The initial shuffle partition count is enough for ``target_partition_bytes``
    per partition (at least two waves of tasks); AQE coalesces it down when
    a stage shuffles less. Broadcasts stay bounded by ``broadcast_bytes``,
    which Spark checks against measured sizes at run time.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Checkpoints cut lineage for exact row numbering; Spark removes them
        # once their data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
