"""Event-time windowed streams that use a watermark to finalize results.

Events are read in arrival order. Only those within the allowed lateness are accepted, so the
watermark never passes an accepted event and results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.defaults import IDLE_TIMEOUT_MS, LATENESS_MS
from lulltrack.functions.clock import DAY_MS, MINUTE_MS, interval, period_index
from lulltrack.operators.events import is_on_time
from lulltrack.operators.sessions import (
    SESSION_COLUMNS,
    duration_column,
    event_span_aggregates,
)
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.streaming.combine import combine_within_partitions
from lulltrack.streaming.runner import (
    LARGE_STATE,
    LIVE,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)

ACTIVE_KEYS_SCHEMA = "window_ms BIGINT, num_events BIGINT, num_keys BIGINT"

# Merge sessions within each input partition to avoid shuffling every event of a hot key.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Spark's watermark starts at the Unix epoch and would drop all earlier events. Shifting timestamps
# forward by 2,000 years preserves their month, day and hour, and supports dates before year 1.
_SHIFT_MS = 5 * 146_097 * DAY_MS


def _with_watermark(events: DataFrame, lateness_ms: int) -> DataFrame:
    shifted_df = events.withColumn(
        "time", F.timestamp_millis(F.col("event_ms") + _SHIFT_MS)
    )
    return shifted_df.withWatermark("time", interval(lateness_ms))


def finalized_sessions(
    events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS, lateness_ms: int = LATENESS_MS
) -> DataFrame:
    """Emit each session once, when the watermark is more than ``gap_ms`` past its last event."""
    # Spark closes a window when the watermark reaches its end. An extra microsecond makes that
    # comparison strict without merging more events, since event times are whole milliseconds.
    window = F.session_window("time", f"{interval(gap_ms)} 1 microsecond")
    sessions = (
        _with_watermark(events, lateness_ms)
        .groupBy("id", window)
        .agg(*event_span_aggregates())
    )
    return sessions.select("*", duration_column()).select(*SESSION_COLUMNS)


class EventTimeJob:
    """Appends finalized sessions under ``folder`` and quarantines late and future-dated events."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = IDLE_TIMEOUT_MS,
        lateness_ms: int = LATENESS_MS,
    ) -> None:
        self._spark, self._folder = spark, folder
        self._gap_ms = gap_ms
        self._lateness_ms = lateness_ms

    def start(
        self, events: DataFrame, options: RunOptions = LIVE
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start and return the sessions query and the quarantine query."""
        is_accepted = is_on_time(self._lateness_ms)
        sessions = finalized_sessions(
            events.filter(is_accepted), self._gap_ms, self._lateness_ms
        )
        reason = F.when(F.col("event_ms") > F.col("arrived_ms"), "future").otherwise(
            "late"
        )
        rejected_df = events.filter(~is_accepted).withColumn("reason", reason)
        return (
            self._append(sessions, "sessions", options),
            self._append(rejected_df, "set-aside", options),
        )

    def sessions(self) -> DataFrame:
        schema = "id STRING, start_ms BIGINT, duration_ms BIGINT, num_events BIGINT"
        return self._spark.read.schema(schema).parquet(f"{self._folder}/sessions")

    def set_aside(self) -> DataFrame:
        """Return the quarantined events with their ``reason``: 'late' or 'future'."""
        return self._spark.read.parquet(f"{self._folder}/set-aside")

    def _append(self, df: DataFrame, name: str, options: RunOptions) -> StreamingQuery:
        return start_query(
            self._spark,
            df.writeStream.format("parquet").option("path", f"{self._folder}/{name}"),
            name,
            f"{self._folder}/checkpoints/{name}",
            options.for_part(name),
            LARGE_STATE | _MERGE_BEFORE_SHUFFLE,
        )


def active_keys(
    events: DataFrame,
    length_ms: int = IDLE_TIMEOUT_MS,
    slide_ms: int = MINUTE_MS,
    lateness_ms: int = LATENESS_MS,
) -> DataFrame:
    """Return a stream of exact event counts and distinct key counts per sliding window.

    Streaming queries do not support distinct aggregations, so keys are deduplicated per window and
    then counted. The watermark evicts both the deduplication and the aggregation state.
    """
    if length_ms % slide_ms:
        raise ValueError("a window's length must be a multiple of its slide")
    window = F.window(
        "time", *map(interval, (length_ms, slide_ms, _SHIFT_MS % slide_ms))
    )
    per_slide_df = combine_within_partitions(
        events.withColumn("slide", period_index("event_ms", slide_ms)),
        ["id", "slide"],
        event_ms="max",
    )
    key_increments = (
        _with_watermark(per_slide_df, lateness_ms)
        .select(window, "id")
        .dropDuplicates()
        .select("window", F.lit(0).alias("events"), F.lit(1).alias("keys"))
    )
    event_increments = _with_watermark(events.select("event_ms"), lateness_ms).select(
        window, F.lit(1).alias("events"), F.lit(0).alias("keys")
    )
    totals = (
        event_increments.union(key_increments)
        .groupBy("window")
        .agg(F.sum("events").alias("num_events"), F.sum("keys").alias("num_keys"))
    )
    window_ms = F.unix_millis("window.start") - _SHIFT_MS
    return totals.select(window_ms.alias("window_ms"), "num_events", "num_keys")


def ensure_active_keys_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable.ensure(spark, path, ACTIVE_KEYS_SCHEMA, ["window_ms"])


def start_active_keys(
    events: DataFrame,
    table: StoredTable,
    options: RunOptions = RunOptions(trigger_ms=MINUTE_MS),
) -> StreamingQuery:
    """Start a query that upserts updated window counts of on-time events, even for open windows."""

    def upsert_batch(window_counts: DataFrame, batch: BatchId) -> None:
        table.upsert(window_counts, batch, check_keys=False)

    window_counts = active_keys(events.filter(is_on_time(LATENESS_MS)))
    writer = foreach_batch_writer(
        window_counts, with_materialized_batch(upsert_batch), "update"
    )
    checkpoint = table.companion("checkpoint")
    return start_query(
        table.spark, writer, "active-keys", checkpoint, options, LARGE_STATE
    )
