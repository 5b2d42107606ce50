"""Compact incremental aggregates over large streams: hourly counts and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.operators.sketches import frequent_key_summary, extract_frequent_keys
from lulltrack.operators.update_log import (
    compute_hourly_increments,
    filter_keyed_updates,
    get_latest_updates,
    with_fired_ms,
)
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.streaming.runner import (
    LIVE,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)

HOURLY_ROLLUP_SCHEMA = (
    "hour_ms BIGINT, new_events BIGINT, sessions_opened BIGINT, sessions_expired BIGINT"
)
HOT_KEYS_SCHEMA = "id STRING, est_events BIGINT, total_events BIGINT"
_APPLIED_SCHEMA = "id STRING, batch_id BIGINT, num_events BIGINT, expired BOOLEAN"


class HourlyRollupJob:
    """Rolls up cumulative updates into hourly counts of new events and opened/expired sessions."""

    def __init__(
        self, spark: SparkSession, path: str, trigger_times: DataFrame
    ) -> None:
        self.hours = StoredTable.ensure(spark, path, HOURLY_ROLLUP_SCHEMA, ["hour_ms"])
        self._applied = StoredTable.ensure(
            spark, self.hours.companion("applied"), _APPLIED_SCHEMA, ["id"]
        )
        self._fired = trigger_times

    def start(self, log: DataFrame, options: RunOptions = LIVE) -> StreamingQuery:
        """Start the job on a batch-ordered update log, skipping batches with no trigger time."""
        writer = foreach_batch_writer(
            filter_keyed_updates(log), with_materialized_batch(self._add)
        )
        checkpoint = self.hours.companion("checkpoint")
        return start_query(log.sparkSession, writer, "rollup", checkpoint, options)

    def _add(self, log: DataFrame, batch_id: BatchId) -> None:
        """Aggregate one micro-batch. Each id's latest update is written last, for safe replays."""
        updates = with_fired_ms(log, self._fired)
        applied = self._applied.read().join(
            log.select("id").distinct(), "id", "left_semi"
        )
        increments = compute_hourly_increments(updates, applied)
        combined = increments.withColumn("changed", F.lit(True)).unionByName(
            self.hours.read(), allowMissingColumns=True
        )
        totals = combined.groupBy("hour_ms").agg(
            F.bool_or("changed").alias("changed"),
            *[F.sum(name).alias(name) for name in increments.columns[1:]],
        )
        self.hours.upsert(totals.filter("changed"), batch_id, check_keys=False)
        latest = get_latest_updates(applied.union(updates.select(*applied.columns)))
        self._applied.upsert(latest, batch_id, check_keys=False)


def ensure_hot_keys_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable.ensure(spark, path, HOT_KEYS_SCHEMA)


def start_hot_keys(
    events: DataFrame,
    table: StoredTable,
    min_share: float = 0.005,
    options: RunOptions = LIVE,
) -> StreamingQuery:
    """Maintain a table of the keys that account for at least ``min_share`` of all events so far."""

    def write_hot_keys(summary: DataFrame, batch_id: BatchId) -> None:
        table.overwrite(extract_frequent_keys(summary, min_share), batch_id)

    writer = foreach_batch_writer(
        frequent_key_summary(events, min_share),
        with_materialized_batch(write_hot_keys),
        "complete",
    )
    return start_query(
        table.spark, writer, "hot-keys", table.companion("checkpoint"), options
    )
