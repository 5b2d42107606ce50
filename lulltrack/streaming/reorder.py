"""Streaming job that sessionizes out-of-order events by event time.

Events are buffered in a stored table until the watermark (the maximum event time minus
``delay_ms``) has passed their tick. Complete ticks are then released in order to the arrival-clock
job, so the session table matches a backfill of the released events regardless of micro-batch
boundaries. The buffer holds at most ``delay_ms`` plus one tick of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.defaults import LATENESS_MS
from lulltrack.operators.events import is_on_time
from lulltrack.operators.ticks import TickClock
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.sources.workspace import summarized
from lulltrack.streaming.arrival_clock import STATE_RETENTION_S, ArrivalClockJob
from lulltrack.streaming.runner import (
    LIVE,
    BatchHandler,
    RunOptions,
    foreach_batch_writer,
    start_query,
)

BUFFER_SCHEMA = "id STRING, event_ms BIGINT"
QUARANTINE_SCHEMA = f"{BUFFER_SCHEMA}, arrived_ms BIGINT, reason STRING"


class ReorderingJob:
    """Maintains each key's latest event-time session in the table at ``table_path``.

    Events are never dropped or re-timestamped. Rejected events are appended to the quarantine
    table ``set_aside`` with a ``reason``: 'future' if the event time is after the arrival time,
    'late' if the lag exceeds the delay, and 'overtaken' if their tick was already released.

    ``outputs`` are passed to the underlying ``ArrivalClockJob``, which gets the released events.
    Both jobs share a checkpoint, so a delay can be added later, or removed after ``flush``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        delay_ms: int = LATENESS_MS,
        clock: TickClock = TickClock(),
        quarantine_path: str | None = None,
        **outputs: str | BatchHandler | None,
    ) -> None:
        if delay_ms < 0:
            raise ValueError(f"the delay cannot be negative: {delay_ms}")
        self.sessions = ArrivalClockJob(spark, table_path, clock, **outputs)
        self.table, self.progress = self.sessions.table, self.sessions.progress
        self.set_aside = StoredTable.ensure(
            spark, quarantine_path or f"{self.table.path}/set-aside", QUARANTINE_SCHEMA
        )
        self.buffer = StoredTable.ensure(
            spark,
            self.table.companion("buffer"),
            BUFFER_SCHEMA,
            retention_s=STATE_RETENTION_S,
        )
        self._delay_ms, self._clock = delay_ms, clock

    def start(self, events: DataFrame, options: RunOptions = LIVE) -> StreamingQuery:
        """Start or resume the job from its checkpoint. Null-id rows only advance the clock."""
        writer = foreach_batch_writer(
            events.select("id", "event_ms", "arrived_ms"), self._advance
        )
        spark = events.sparkSession
        checkpoint = self.sessions.checkpoint
        return start_query(
            spark, writer, "sessions", checkpoint, options, progress=self.progress
        )

    def flush(self) -> None:
        """Release all buffered events.

        Call this only when the job is stopped and no earlier events can still arrive. The table
        then matches a backfill of all accepted events.
        """
        max_tick = (
            self.buffer.read().agg(F.max(self._clock.tick("event_ms"))).first()[0]
        )
        if max_tick is not None:
            self._release(
                self.buffer.read().limit(0), max_tick, BatchId("flush", max_tick)
            )

    def _advance(self, events: DataFrame, batch_id: BatchId) -> None:
        """Process one micro-batch. The buffer is written last, so a replay reads the same state."""
        if self.buffer.has_applied(batch_id):
            return
        released_tick = self.buffer.notes.get("released")
        is_accepted = F.col("reason").isNull()
        watermark = F.max(F.when(is_accepted, F.col("event_ms"))) - self._delay_ms
        with summarized(
            events.withColumn("reason", self._reason(released_tick)),
            through=F.greatest(self._clock.tick(watermark) - 1, F.lit(released_tick)),
            set_aside=F.count("reason"),
        ) as (classified, metrics):
            if metrics["set_aside"]:
                self.set_aside.append(classified.filter(~is_accepted), batch_id)
            self._release(classified.filter(is_accepted), metrics["through"], batch_id)

    def _reason(self, released_tick: int | None) -> Column:
        return (
            F.when(F.col("event_ms") > F.col("arrived_ms"), "future")
            .when(~is_on_time(self._delay_ms), "late")
            .when(self._clock.tick("event_ms") <= F.lit(released_tick), "overtaken")
        )

    def _release(
        self, accepted: DataFrame, cutoff_tick: int | None, batch_id: BatchId
    ) -> None:
        """Apply pending events through ``cutoff_tick``, which is None until one is accepted."""
        pending = accepted.select("id", "event_ms").union(self.buffer.read())
        is_due = self._clock.tick("event_ms") <= F.lit(cutoff_tick)
        # A heartbeat row advances the clock to the cutoff tick even if that tick has no events.
        heartbeat = pending.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(cutoff_tick).cast("bigint") * self._clock.tick_ms
        )
        due_events = pending.union(heartbeat).filter(is_due)
        self.sessions.advance(
            due_events.withColumn("arrived_ms", F.col("event_ms")), batch_id
        )
        self.buffer.overwrite(
            pending.filter(~is_due), batch_id, {"released": cutoff_tick}
        )
