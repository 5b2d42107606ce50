"""Reads a job's open sessions from Spark's state store, as per-batch snapshots or a change feed.

Spark retains the state of the last ``spark.sql.streaming.minBatchesToRetain`` micro-batches. This
module never writes to a checkpoint, so it is safe to use while the job is running.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lulltrack.streaming.buckets import diff_state_versions, unpack_sessions

_AGGREGATE_COLUMNS = ("num_events", "start_ms", "end_ms")


class CheckpointHistory(NamedTuple):
    """The range of micro-batches whose state a checkpoint retains, and its partition count."""

    first_batch: int
    last_batch: int
    partitions: int


def history(spark: SparkSession, checkpoint: str) -> CheckpointHistory:
    """Read the state metadata of a checkpoint that has at least one committed micro-batch."""
    operators = (
        spark.read.format("state-metadata").load(checkpoint).filter("operatorId = 0")
    )
    return CheckpointHistory(
        *operators.select("minBatchId", "maxBatchId", "numPartitions").first()
    )


def read_open_sessions(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Return the sessions that were open after a micro-batch, each with its ``deadline_ms``."""
    return unpack_sessions(_read_state(spark, checkpoint, batchId=batch_id))


def state_changes(
    spark: SparkSession,
    checkpoint: str,
    first_batch: int | None = None,
    last_batch: int | None = None,
) -> DataFrame:
    """Return one row per ``batch_id`` and ``id`` whose open session changed in that batch.

    ``change`` is 'added', 'changed' or 'removed'. The aggregates describe the session after the
    batch, or before it for 'removed'. The range defaults to all batches with available changes.
    """
    first_batch, last_batch = resolve_batch_range(
        history(spark, checkpoint), first_batch, last_batch
    )
    feed_options = {
        "readChangeFeed": True,
        "changeStartBatchId": first_batch,
        "changeEndBatchId": last_batch,
    }
    versions = _read_state(spark, checkpoint, **feed_options).select(
        "bucket", "sessions", "batch_id"
    )
    if first_batch:
        baseline = _read_state(spark, checkpoint, batchId=first_batch - 1)
        versions = versions.union(
            baseline.select("bucket", "sessions", F.lit(first_batch - 1))
        )

    # Diff sessions within each bucket, so unchanged sessions are never exploded into rows.
    previous = F.lag("sessions").over(Window.partitionBy("bucket").orderBy("batch_id"))
    version_pairs = versions.withColumns(
        {"before": previous, "after": F.col("sessions")}
    )
    return diff_state_versions(version_pairs.filter(F.col("batch_id") >= first_batch))


def resolve_batch_range(
    retained: CheckpointHistory, first_batch: int | None, last_batch: int | None
) -> tuple[int, int]:
    """Default and validate a batch range. Diffing needs the state from before its first batch."""
    earliest = retained.first_batch and retained.first_batch + 1
    first_batch = earliest if first_batch is None else first_batch
    last_batch = retained.last_batch if last_batch is None else last_batch
    if not earliest <= first_batch <= last_batch <= retained.last_batch:
        raise ValueError(
            f"changes are known for the batches {earliest} to {retained.last_batch}"
        )
    return first_batch, last_batch


def find_mismatches(changes: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile state changes against the logged updates and return the mismatches.

    ``problem`` is 'no_update', 'no_change', 'other_change' or 'other_totals'.
    """
    updates_with_end = updates.withColumn(
        "end_ms", F.col("start_ms") + F.col("duration_ms")
    )
    logged = updates_with_end.groupBy("batch_id", "id").agg(
        _aggregates_where(F.col("was_held"), "resumed"),
        _aggregates_where(~F.col("expired"), "left_open"),
    )
    open_before = F.isnotnull("resumed")
    open_after = F.isnotnull("left_open")
    expected = (
        F.when(open_before & open_after, "changed")
        .when(open_after, "added")
        .when(open_before, "removed")
    )
    # A session can gain events and expire in one batch, so its final update may count more events.
    totals_match = F.when(
        expected == "removed", F.col("num_events") <= F.col("resumed.num_events")
    )
    totals_match = totals_match.otherwise(
        F.struct(*_AGGREGATE_COLUMNS) == F.col("left_open")
    )
    problem = (
        F.when(F.isnull("change") & expected.isNotNull(), "no_change")
        .when(F.isnotnull("change") & expected.isNull(), "no_update")
        .when(F.col("change") != expected, "other_change")
        .when(~totals_match, "other_totals")
    )
    joined = changes.join(logged, ["batch_id", "id"], "full_outer")
    return joined.select("batch_id", "id", problem.alias("problem")).dropna()


def _read_state(spark: SparkSession, checkpoint: str, **options: int) -> DataFrame:
    state_df = spark.read.format("statestore").options(**options).load(checkpoint)
    return state_df.select("*", "key.bucket", "value.groupState.sessions")


def _aggregates_where(condition: Column, alias: str) -> Column:
    """Return a struct of the aggregates in a group's single matching row, or null if none matches."""
    aggregates = [
        F.max(F.when(condition, F.col(name))).alias(name) for name in _AGGREGATE_COLUMNS
    ]
    return F.when(F.bool_or(condition), F.struct(*aggregates)).alias(alias)
