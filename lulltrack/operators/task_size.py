"""Partition sizing for sorts, to keep per-task memory bounded as the table grows.

Adaptive query execution coalesces shuffle partitions based on their compressed size and never
adds partitions. A task that sorts its rows several times uses about 20x that size in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def partitions_for_rows(spark: SparkSession, count: float) -> int:
    """Return the configured shuffle partition count, increased if needed to fit ``count`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(count / ROWS_PER_TASK))


def repartition_if_large(rows: DataFrame, count: float, *key: str) -> DataFrame:
    """Repartition by ``key`` unless the estimated ``count`` of rows fits in a single task."""
    if count <= ROWS_PER_TASK:
        return rows
    return rows.repartition(partitions_for_rows(rows.sparkSession, count), *key)
